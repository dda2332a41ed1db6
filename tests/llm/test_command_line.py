"""The corpus jobs from the command line. All texts and archive records are made up for the tests."""

import pytest

from funnelworks.llm.__main__ import JOBS, main
from funnelworks.llm.winnowing import winnow
from tests.llm.corpora import make_document, generate_text, write_corpus
from tests.llm.test_warc import make_warc_record
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("name", JOBS)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_dedup_index_persists_across_runs(spark, tmp_path):
    for day, texts in {"monday": {1: "old"}, "tuesday": {2: "OLD", 3: "new"}}.items():
        (tmp_path / day).mkdir()
        source = write_corpus(
            tmp_path / day,
            [make_document(doc_id, text, "a") for doc_id, text in texts.items()],
            [],
        )
        main(
            [
                "exact_dedup",
                source,
                "--index",
                str(tmp_path / "index"),
                "--output",
                f"{source}/result",
            ]
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{source}/result"), "doc_id", "keep_id"
    ) == [(2, 1), (3, 3)]


def test_fingerprints_respect_k_and_window_options(spark, tmp_path):
    source = write_corpus(tmp_path, [make_document(1, generate_text(1), "a")], [])
    main(
        [
            "fingerprints",
            source,
            "--k",
            "4",
            "--window",
            "3",
            "--output",
            f"{source}/result",
        ]
    )
    (row,) = spark.read.parquet(f"{source}/result").collect()
    assert list(row.fingerprint) == [
        values.tolist() for values in winnow(generate_text(1), 4, 3)
    ]


def test_resolves_revisits_from_raw_records_table(spark, tmp_path):
    records = [
        make_warc_record("r", 0, 200, 'ETag: "1"', body=b"page"),
        make_warc_record("v", 1, 304, 'ETag: "1"'),
    ]
    spark.createDataFrame([(raw,) for raw in records], "record binary").write.parquet(
        f"{tmp_path}/records.parquet"
    )
    main(["revisit_contents", str(tmp_path), "--output", f"{tmp_path}/result"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "record_id", "payload"
    ) == [("v", b"page")]
