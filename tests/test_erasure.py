"""Erasing customers from the stored tables. The phones are made up for the tests."""

from collections import Counter
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from funnelworks.plans.loads import jobs
from funnelworks.plans.loads.erasure import CustomerStore, IncompleteErasureError
from funnelworks.plans.snapshot.rows import snapshot_rows
from funnelworks.sources import folders
from funnelworks.sources.crm import Crm, read_table
from tests.support import (
    MAIN_FUNNEL_ID,
    assert_matches_sql_definition,
    assert_tables_equal,
    make_timestamp,
    make_card,
    make_custom_fields,
    make_log_row,
    collect_sorted_rows,
    write_source,
)

PHONES = "+0 (11) 22,none"
RETAINED_ROWS = {
    "lead_changes": [
        make_log_row("007", "1", make_timestamp(14), created_at_dt=make_timestamp(14)),
        make_log_row("", "1", make_timestamp(1)),
        make_log_row(
            "8",
            "1",
            make_timestamp(2),
            custom_fields=make_custom_fields((505, "none"), (506, "01122")),
        ),
        make_log_row(
            "9",
            "1",
            make_timestamp(2),
            custom_fields=make_custom_fields((505, "01122"))[:-1],
        ),
    ],
    "status_transitions": [],
    "lead_cards": [make_card(8)],
}
ROWS_TO_ERASE = {
    "lead_changes": [
        make_log_row(
            "7",
            "2",
            make_timestamp(1),
            name="secret",
            custom_fields=make_custom_fields((505, "033"), (505, "044", "0-11-22")),
        ),
        make_log_row(
            "",
            "3",
            make_timestamp(3),
            name="secret",
            custom_fields=make_custom_fields((505, "01122")),
        ),
    ],
    "status_transitions": [
        make_log_row("7", "143", make_timestamp(8), name="secret", old_status_id="2")
    ],
    "lead_cards": [make_card(7, "secret")] * 2,
}


@pytest.fixture
def source(tmp_path):
    return write_source(
        tmp_path / "source",
        **{name: RETAINED_ROWS[name] + ROWS_TO_ERASE[name] for name in ROWS_TO_ERASE},
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "store")


def assert_erased(spark, target):
    expected_source = write_source(Path(target).with_name("remaining"), **RETAINED_ROWS)
    tables = CustomerStore(spark, target, int(MAIN_FUNNEL_ID)).tables
    for name in RETAINED_ROWS:
        assert_tables_equal(
            tables[name].read().drop("change_date"),
            read_table(spark, expected_source, name),
        )
    assert_matches_sql_definition(
        tables["snapshot"].read(), "snapshot_backfill", expected_source
    )
    assert not any(
        "secret" in str(pq.ParquetFile(file).read().to_pylist())
        for file in Path(target).rglob("*.parquet")
    )


def test_erases_only_matching_customer_from_all_tables_and_files(spark, source, target):
    expected_counts = [
        ("lead_cards", 3, 1),
        ("lead_changes", 6, 4),
        ("snapshot", 15, 4),
        ("status_transitions", 1, 0),
    ]
    assert (
        collect_sorted_rows(
            jobs.contact_erasure(spark, source, phones=PHONES, target=target)
        )
        == expected_counts
    )
    assert_erased(spark, target)
    rerun_df = jobs.contact_erasure(spark, source, phones=PHONES, target=target)
    assert collect_sorted_rows(rerun_df) == [
        (name, after, after) for name, _, after in expected_counts
    ]


def test_interrupted_erasure_resumes_after_matching_contacts_are_deleted(
    spark, source, target, monkeypatch
):
    original_publish = folders.Folder.publish_text
    write_counter = count()

    def fail_on_second_transitions_write(folder, *args):
        if folder.path.endswith("status_transitions") and next(write_counter) == 1:
            raise OSError("power cut")
        original_publish(folder, *args)

    monkeypatch.setattr(
        folders.Folder, "publish_text", fail_on_second_transitions_write
    )
    with pytest.raises(OSError, match="power cut"):
        jobs.contact_erasure(spark, source, phones=PHONES, target=target)
    jobs.contact_erasure(spark, source, phones=PHONES, target=target)
    assert_erased(spark, target)


def test_folders_from_previous_jobs_are_reported_not_deleted(
    spark, source, target, monkeypatch
):
    store = CustomerStore(spark, target, int(MAIN_FUNNEL_ID))
    crm = Crm.read(spark, source)
    store.fill(crm)
    monkeypatch.setattr(folders, "_own_folders", set())
    with pytest.raises(IncompleteErasureError) as exc_info:
        store.erase(["01122"], crm.stages)
    folders_with_pii = {
        str(file.parent)
        for file in Path(target).rglob("*.parquet")
        if "secret" in str(pq.ParquetFile(file).read().to_pylist())
    }
    assert folders_with_pii and folders_with_pii <= set(exc_info.value.folders)
    assert collect_sorted_rows(store.cards.read(), "id") == [(8,)]


def test_unaffected_leads_are_not_shuffled_or_recomputed(
    spark, tmp_path, target, write_plans, monkeypatch
):
    retained_rows = [
        make_log_row(lead_id, "1", make_timestamp(1))
        for lead_id in ["007", "tmp-1", *map(str, range(100, 5_100))]
    ]
    rows_to_erase = [
        *ROWS_TO_ERASE["lead_changes"],
        make_log_row(
            "tmp-2",
            "2",
            make_timestamp(1),
            custom_fields=make_custom_fields((505, "01122")),
        ),
    ]
    source = write_source(
        tmp_path / "source",
        lead_changes=retained_rows + rows_to_erase,
        lead_cards=ROWS_TO_ERASE["lead_cards"],
    )
    recomputed_ids = []

    def spy_snapshot_rows(crm, scope):
        recomputed_ids.extend(collect_sorted_rows(crm.logs, "id"))
        return snapshot_rows(crm, scope)

    monkeypatch.setattr(
        "funnelworks.plans.snapshot.store.snapshot_rows", spy_snapshot_rows
    )
    jobs.contact_erasure(spark, source, phones=PHONES, target=target)
    shuffled = [
        "hashpartitioning(change_date" in plan
        for path, plan in write_plans
        if "/lead_changes/" in path
    ]
    assert shuffled == [False, False]
    assert recomputed_ids == [("007",), ("tmp-1",)]
    expected_source = write_source(tmp_path / "remaining", lead_changes=retained_rows)
    assert_matches_sql_definition(
        CustomerStore(spark, target, int(MAIN_FUNNEL_ID)).snapshot.read(),
        "snapshot_backfill",
        expected_source,
    )


def test_logs_are_scanned_once_each_for_lead_lookup_row_extraction_and_rewrite(
    spark, source, target, monkeypatch
):
    store = CustomerStore(spark, target, int(MAIN_FUNNEL_ID))
    crm = Crm.read(spark, source)
    store.fill(crm)
    scan_counts, written_rows = Counter(), []
    original_collect = type(crm.logs).collect
    original_write = DataFrameWriter.parquet

    def record_scans(df):
        scan_counts.update(
            name
            for name in store.tables
            if any(f"/store/{name}/" in file for file in df.inputFiles())
        )

    def spy_collect(df):
        record_scans(df)
        return original_collect(df)

    def spy_write(writer, path, **options):
        record_scans(writer._df)
        original_write(writer, path, **options)
        written_rows.extend(
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(path).rglob("*.parquet")
        )

    monkeypatch.setattr(type(crm.logs), "collect", spy_collect)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    store.erase(["01122"], crm.stages)
    assert [
        scan_counts[name] for name in ("lead_changes", "status_transitions", "snapshot")
    ] == [3, 3, 2]
    assert written_rows and "secret" not in str(written_rows)
    assert_erased(spark, target)


def test_incomplete_and_duplicate_rows_are_retained_unless_they_match_customer(
    spark, tmp_path, target
):
    def make_change(lead_id, day, **columns):
        return make_log_row(
            lead_id,
            "2",
            make_timestamp(day),
            created_at_dt=make_timestamp(day),
            **columns,
        )

    phone_fields = make_custom_fields((505, "01122"))
    retained_rows = [
        make_change(None, 1),
        make_change("", 8),
        make_change("07", 15),
        make_change("tmp", 22),
        make_change("8", 1, name=None, custom_fields=None),
    ]
    rows_to_erase = [
        make_change(lead_id, day, custom_fields=phone_fields)
        for lead_id, day in [(None, 1), ("", 8), ("7", 2)]
    ]
    rows_to_erase.append(
        make_change("7", 29, name=None, custom_fields=None, pipeline_id=None)
    )
    cards = [make_card(8, None, None, None), make_card(None)]
    source = write_source(
        tmp_path / "source",
        lead_changes=2 * (retained_rows + rows_to_erase),
        lead_cards=[*cards, make_card(7, None)],
    )
    counts = collect_sorted_rows(
        jobs.contact_erasure(spark, source, phones=PHONES, target=target)
    )
    assert counts[:2] + counts[3:] == [
        ("lead_cards", 3, 2),
        ("lead_changes", 18, 10),
        ("status_transitions", 0, 0),
    ]
    expected_source = write_source(
        tmp_path / "remaining", lead_changes=2 * retained_rows, lead_cards=cards
    )
    store = CustomerStore(spark, target, int(MAIN_FUNNEL_ID))
    assert_tables_equal(
        store.logs["lead_changes"].read().drop("change_date"),
        read_table(spark, expected_source, "lead_changes"),
    )
    assert store.logs["lead_changes"].last_written() == [
        make_timestamp(1).date(),
        make_timestamp(8).date(),
    ]
    assert_matches_sql_definition(
        store.snapshot.read(), "snapshot_backfill", expected_source
    )
