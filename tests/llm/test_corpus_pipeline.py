"""Tests for the corpus pipeline: per-stage output, edge-case corpora and resuming after a failure."""

from collections import Counter

import pytest

import corpus_pipeline
from funnelworks.llm.corpus import read_corpus
from funnelworks.sources.folders import materialise
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_document,
    replace_words,
    make_documents_df,
    generate_text,
    read_document_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows


def test_each_stage_removes_expected_content(spark, tmp_path):
    clean = [(n, generate_text(n, 150), "abc"[n % 3]) for n in range(60)]
    low_quality = [
        (n, generate_text(n).upper().replace(" ", "!! "), "a") for n in range(60, 80)
    ]
    with_footer = [
        (n, f"{generate_text(n)}\nsubscribe to our letter", "a") for n in (80, 81)
    ]
    near_duplicate = (82, replace_words(generate_text(1, 150), 70), "b")
    rows = [
        *clean,
        *low_quality,
        *with_footer,
        near_duplicate,
        (83, generate_text(2, 150), "c"),
    ]
    source = write_corpus(
        tmp_path,
        [make_document(*row) for row in rows],
        [(n, int(n < 60), 0) for n in range(0, 80, 2)],
    )

    docs = make_documents_df(spark, rows)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialise(stage(spark, docs, source))
    id_counts = {
        name: Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))
        for name, df in stage_outputs.items()
    }

    assert sorted(id_counts["quality_classifier"].elements()) == [
        *range(60),
        80,
        81,
        82,
        83,
    ]
    assert sorted(id_counts["line_dedup"].elements()) == [*range(60), 80, 81, 82]
    cleaned = collect_sorted_rows(
        stage_outputs["line_dedup"].filter("doc_id IN (80, 81)"),
        "doc_id",
        "text",
        "n_chars",
    )
    assert cleaned == [
        (80, with_footer[0][1], len(with_footer[0][1])),
        (81, generate_text(81), len(generate_text(81))),
    ]
    assert sorted(id_counts["near_dedup"].elements()) == [*range(60), 80, 81]
    word_counts = Counter()
    for doc_source, text in collect_sorted_rows(
        stage_outputs["source_mix"], "source", "text"
    ):
        word_counts[doc_source] += len(text.split())
    assert [
        8 * word_counts[doc_source] / word_counts.total() for doc_source in "abc"
    ] == pytest.approx([5, 2, 1], abs=0.15)
    assert stage_outputs["source_mix"].columns == DOCUMENTS_SCHEMA.names
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted_rows(
                stage_outputs["packing"].filter("start = 0"), "doc_id"
            )
        )
        == id_counts["source_mix"]
    )


def test_packed_sequences_have_no_gaps(spark, corpus):
    sequence_lengths = Counter()
    chunks = corpus_pipeline.run(spark, corpus).orderBy("offset").collect()
    for chunk in chunks:
        assert (chunk.offset, len(chunk.ids)) == (
            sequence_lengths[chunk.sequence_id],
            4 * chunk.length,
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        max(sequence_lengths.values(), default=0) <= 2048
        and bool(chunks) != read_corpus(spark, corpus).isEmpty()
    )
    assert {chunk.doc_id for chunk in chunks} <= {
        row["doc_id"] for row in read_document_rows(corpus)
    }


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, odd_corpus, monkeypatch
):
    source = write_corpus(
        tmp_path, [make_document(n, generate_text(n), "a") for n in range(4)], []
    )
    work_dir = tmp_path / "w"
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return materialise(docs.filter("doc_id > 0"))

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            "doc_id < 3"
            if len(calls) > 2
            else "assert_true(doc_id < 3, 'stopped') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, source, work=str(work_dir))
    for _ in range(2):
        assert collect_sorted_rows(
            corpus_pipeline.run(spark, source, work=str(work_dir)), "doc_id"
        ) == [(1,), (2,)]
    assert calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run(spark, odd_corpus, work=str(work_dir))
