"""Generate random CRM tables with a high rate of edge cases.

All data is synthetic, including the phone numbers, email addresses and malformed JSON.
Values are sampled from small pools so that ties, duplicates and rows on week boundaries occur frequently.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import (
    BOTH_TAGS,
    MAIN_FUNNEL_ID,
    make_timestamp,
    make_card,
    make_custom_fields,
    make_log_row,
    write_source,
)

# Covers tied and non-numeric sort keys, statuses whose sort key varies by funnel, and a lost stage mid-funnel.
_STAGE_ORDER_BY_FUNNEL = {
    int(MAIN_FUNNEL_ID): {
        "1": "10",
        "2": "20",
        "10": "20",
        "x": "025",
        "3": "",
        "4": "10500",
        "142": "10000",
        "143": "11000",
    },
    987: {
        "1": "10",
        "143": "15",
        "5": "20",
        "2": "40",
        "4": "50",
        "6": " 7",
        "142": "10000",
    },
    55: {"9": "none"},
    56: {"1": "1", "142": "10000"},
}
_LEAD_IDS = [
    *map(str, range(1, 26)),
    "007",
    "03",
    "",
    "tmp-1",
    " 4",
    "5\n",
    "-3",
    "1234567890123456789",
]
_EDGE_CASE_CARDS = [make_card(7, "twin", "demo")] * 2 + [
    make_card(-3, "a"),
    make_card(-3, "b"),
    make_card(1234567890123456789, tags=BOTH_TAGS),
]
_FUNNELS = (
    [MAIN_FUNNEL_ID] * 12 + ["987"] * 4 + ["55", "404", "", None, f"0{MAIN_FUNNEL_ID}"]
)
_STATUSES = [
    "1",
    "1",
    "1",
    "2",
    "2",
    "10",
    "x",
    "3",
    "4",
    "5",
    "6",
    "9",
    "77",
    "",
    "142",
    "143",
    "143",
    "143",
]
_NAMES = [
    None,
    "",
    "plain",
    "plain",
    ' "quoted", tab\t\\n \\',
    "line\r\nbreak 🚀",
    "\\N",
    "Ёлка",
    "ёлка",
    "￮",
]
_TAGS = [
    None,
    "",
    BOTH_TAGS,
    "Лендинг",
    "Заявка с сайта (чат), VIP",
    "лендинг,Заявка с сайта",
]
_TAGS += [" vip,,VIP ,demo", "demo"]
_FIELDS = [
    None,
    "",
    "[]",
    make_custom_fields((501, "web"))[:-5],
    make_custom_fields((501, "web"))[1:-1],
    "[1, 2]",
    ' [ {"values": [{"enum": "x", "value": "sp\\u0061ced"}], "name": "", "id": 501} ]\n',
    '[{"id": 501, "values": [{"value": "nameless"}]}]',
    make_custom_fields((501, "web"), (502, "north"), (503, "10"), (504, " Too Dear ")),
    make_custom_fields(
        (501, "call"),
        (502, "north"),
        (503, "10"),
        (504, "too dear"),
        (505, "+0 (11) 22"),
    ),
    make_custom_fields((501, "Web"), (502, "south"), (503, "10"), (504, 'said "no"')),
    make_custom_fields(
        (501, ""), (502, "south"), (503, "50"), (505, "01122", "none"), (507, "100")
    ),
    make_custom_fields((502, "south"), (504, "НЕТ денег"), (506, " A@mail.example ")),
    make_custom_fields(
        (501,), (501, "second entry"), (504, ""), (506, "a@mail.example", "none")
    ),
]
_DAY_OFFSETS = [-15, -8, -7, -7, -1, 0, 0, 0, 1, 2, 6, 7, 7, 14, 29]
_SECOND_OFFSETS = [-1, 0, 0, 0, 1, 1800, 1801, 3600, 5400, 43200]
_DELAYS = [0, 0, 0, 1, -5, 3600, 3601, 7200, 86400, 86401, 9 * 86400, 30 * 86400]
_RUN_DATES = [
    "2024-01-15",
    "2024-1-9",
    "2024-01-21",
    "2024-01-08",
    "1970-01-01",
    "2030-01-01",
    "2024-02-29",
]
_INVALID_RUN_DATES = [
    None,
    "",
    "2023-02-29",
    "1969-12-31",
    " 2024-01-15",
    "2024-01-15\n",
    "15.01.2024",
    "2024-01-15T00",
]

# This local time does not exist in New York because of the daylight saving time transition.
_DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def generate_messy_tables(seed: int, n_rows: int = 900) -> dict[str, list[dict]]:
    """Generate rows for the logs, lead cards, funnel stages and job runs, keyed by table name."""
    rng = random.Random(seed)
    return {
        "lead_changes": _generate_log_rows(rng, n_rows),
        "status_transitions": _generate_log_rows(rng, n_rows),
        "lead_cards": [_generate_card(rng) for _ in range(40)] + _EDGE_CASE_CARDS,
        "funnel_stages": [
            {
                "id": funnel,
                "status_id": status,
                "status_name": f"{status} of {funnel}",
                "status_sort": sort_key,
            }
            for funnel, stage_order in _STAGE_ORDER_BY_FUNNEL.items()
            for status, sort_key in stage_order.items()
        ],
        "job_runs": [
            {
                "run_id": 100 - index,
                "ds": run_date,
                "started_at": _generate_timestamp(rng),
            }
            for index, run_date in enumerate(_RUN_DATES + _INVALID_RUN_DATES)
        ],
    }


def write_messy_source(folder: Path, seed: int, n_rows: int = 900) -> str:
    """Write the output of `generate_messy_tables` to a source folder and return its path."""
    return write_source(folder, **generate_messy_tables(seed, n_rows))


def _generate_card(rng: random.Random) -> dict:
    names = ["a", "a", "b", "", None]
    funnels = [int(MAIN_FUNNEL_ID)] * 3 + [987, None]
    return make_card(
        rng.randint(1, 30), rng.choice(names), rng.choice(_TAGS), rng.choice(funnels)
    )


def _generate_timestamp(rng: random.Random) -> datetime:
    return (
        _DST_GAP_TIMESTAMP
        if rng.random() < 0.01
        else make_timestamp(rng.choice(_DAY_OFFSETS), rng.choice(_SECOND_OFFSETS))
    )


def _generate_log_rows(rng: random.Random, n_rows: int) -> list[dict]:
    rows = []
    while len(rows) < n_rows:
        event_time = _generate_timestamp(rng)
        lead_id = rng.choice(
            [
                "1",
                rng.choice(_LEAD_IDS),
                rng.choice(_LEAD_IDS),
                str(rng.randint(26, 120)),
            ]
        )
        row = make_log_row(
            lead_id,
            rng.choice(_STATUSES),
            event_time,
            pipeline_id=rng.choice(_FUNNELS),
            old_status_id=rng.choice([*_STATUSES, None]),
            created_at_dt=rng.choice(
                [
                    event_time,
                    event_time - timedelta(seconds=1),
                    _generate_timestamp(rng),
                    make_timestamp(-30),
                    None,
                ]
            ),
            name=rng.choice(_NAMES),
            custom_fields=rng.choice(_FIELDS),
        )
        if rng.random() < 0.1:
            row["updated_at"] = rng.choice(["", "12", "x", "9" * 17])
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            rows.append(
                row
                | {"ts_captured": event_time + timedelta(seconds=rng.choice(_DELAYS))}
            )
    rng.shuffle(rows)
    return rows
