"""Test the quality classifier on held-out documents, and its components against their definitions."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from funnelworks.llm import jobs
from funnelworks.llm.corpus import read_corpus
from funnelworks.llm.quality import (
    TrainingConfig,
    fit_linear_svm,
    fit_quality_model,
    log_count_ratios,
)
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    read_document_rows,
    write_corpus,
)
from tests.support import assert_tables_equal, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_classifies_held_out_documents_without_label_or_metadata_leakage(
    spark, sample_source, tmp_path
):
    scores = jobs.quality_scores(spark, sample_source).toArrow()
    labels = pq.read_table(f"{sample_source}/labels.parquet")
    held_out_rows = [
        row
        for row in scores.join(labels, "doc_id", join_type="inner").to_pylist()
        if row["held_out"]
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == quality
                    for row in held_out_rows
                    if row["quality"] == quality
                ]
            )
            >= 0.9
        )

    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    assert all(
        held_out == is_held_out(doc_id)
        for doc_id, held_out in collect_sorted_rows(scores, "doc_id", "held_out")
    )
    text_only_rows = [
        (row["doc_id"], row["text"], None, None, None)
        for row in read_document_rows(sample_source)
    ]
    flipped_labels = [
        (doc_id, quality ^ is_held_out(doc_id), None)
        for doc_id, quality, _ in collect_sorted_rows(labels)
    ]
    assert_tables_equal(
        jobs.quality_scores(
            spark, write_corpus(tmp_path, text_only_rows, flipped_labels)
        ),
        scores,
    )


def test_scores_every_row_from_its_text(spark, corpus):
    texts = sorted((row["doc_id"], row["text"]) for row in read_document_rows(corpus))
    scores = collect_sorted_rows(
        jobs.quality_scores(spark, corpus), "doc_id", "score", "predicted"
    )
    assert [doc_id for doc_id, *_ in scores] == [doc_id for doc_id, _ in texts]
    score_by_text = {}
    for (_, text), (_, score, predicted) in zip(texts, scores):
        assert (
            0 <= score <= 1
            and predicted == (score >= 0.3)
            and score_by_text.setdefault(text, score) == score
        )


def test_detects_repetition_of_unseen_words(spark):
    def generate_repetitive_text(seed):
        return " ".join(
            word for word in generate_text(seed, 12).split() for _ in range(5)
        )

    docs_df = make_documents_df(
        spark,
        [
            (n, generate_text(n) if n % 3 else generate_repetitive_text(n))
            for n in range(90)
        ],
    )
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(45)], LABELS_SCHEMA),
    )
    assert_tables_equal(model.keep_good(docs_df, 0.3), docs_df.filter("doc_id % 3 > 0"))


@pytest.mark.parametrize(
    ("labels", "training", "score"),
    [
        ([(1, None), (2, 7), (3, 0), (3, 1), (99, 1)], TrainingConfig(), 1 / 2),
        ([(n, 1) for n in range(8)], TrainingConfig(), 9 / 10),
        ([(n, 0) for n in range(8)], TrainingConfig(max_examples=2), 1 / 4),
        ([(n, 0) for n in range(8)], TrainingConfig(max_ngrams=1), 1 / 2),
    ],
)
def test_falls_back_to_smoothed_prior_of_capped_sample_when_class_is_missing(
    spark, labels, training, score
):
    docs_df = make_documents_df(spark, [(n, generate_text(n)) for n in range(8)] * 2)
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), training
    )
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [score] * 16
    )


def test_log_count_ratios_compare_smoothed_frequencies():
    ratios = log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([1, 2])],
        np.array([True, True, False]),
    )
    assert np.exp(ratios[:4]) == pytest.approx(
        [(3 / 6) / (1 / 5), (2 / 6) / (2 / 5), (1 / 6) / (2 / 5), 1]
    )


def test_svm_weights_locally_minimize_hinge_objective():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 3))
    labels = np.sign(points @ [1, -2, 0.5] + rng.normal(0.5, 1, 40))
    config = TrainingConfig(cost=0.7, max_passes=5_000, tolerance=1e-9)
    fitted_weights = np.append(
        *fit_linear_svm([(np.arange(3), point) for point in points], labels, 3, config)
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.7
            * np.maximum(1 - labels * (points @ weights[:3] + weights[3]), 0).sum()
        )

    assert all(
        objective(fitted_weights) <= objective(fitted_weights + step)
        for step in rng.normal(0, 0.01, (500, 4))
    )


def test_filters_by_score_in_single_scan_without_shuffle(spark, odd_corpus, capsys):
    docs_df = read_corpus(spark, odd_corpus)
    model = fit_quality_model(docs_df, read_corpus(spark, odd_corpus, "labels"))
    scores = model.score(docs_df).collect()
    median_score = sorted(score for _, score in scores)[len(scores) // 2]
    filtered_df = model.keep_good(docs_df, median_score)
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        doc_id for doc_id, score in scores if score >= median_score
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
