"""Tests for license scanning against its SQL definition and a brute-force comparison of all block-template pairs."""

import random
import re
from fractions import Fraction

import pytest

from funnelworks.llm import jobs, licenses
from funnelworks.llm.licenses import scan_licenses, extract_template_bigrams
from tests.llm.corpora import run_sql_definition, make_documents_df, generate_text
from tests.support import assert_tables_equal, collect_sorted_rows


def test_mentions_match_sql_definition_and_labels_are_preserved(spark, corpus):
    result = jobs.license_scan(spark, corpus).toArrow()
    assert_tables_equal(
        result.drop_columns(["labels", "score"]),
        run_sql_definition("license_mentions", corpus),
    )
    for base_labels, labels, score in collect_sorted_rows(
        result, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")} and (
            score == 0 or 0.8 <= score <= 1
        )


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(5)

    def generate_words(min_words, max_words):
        return " ".join(
            rng.choices(
                "abcde", weights=[8, 4, 2, 1, 1], k=rng.randint(min_words, max_words)
            )
        )

    templates = {f"label {n}": [generate_words(4, 16)] for n in range(12)}
    texts = [[generate_words(0, 60) for _ in range(3)] for _ in range(80)]
    expected = [
        (doc_id, block_no, label, float(containment))
        for doc_id, blocks in enumerate(texts)
        for block_no, block in enumerate(blocks)
        for label, (template,) in templates.items()
        if (
            containment := Fraction(
                len(
                    extract_template_bigrams(block) & extract_template_bigrams(template)
                ),
                len(extract_template_bigrams(template)),
            )
        )
        >= Fraction(threshold)
    ]
    docs = make_documents_df(spark, enumerate(map(";".join, texts)))
    result = scan_licenses(docs, templates, {}, float(threshold), block_separator=";")
    assert expected and collect_sorted_rows(
        result.selectExpr("doc_id", "inline(matches)")
    ) == sorted(expected)


def test_detects_wrapped_and_modified_notice_without_license_name(spark):
    notice = """ * Permission is hereby granted, free of charge, to any INDIVIDUAL obtaining a copy
     * of this software and associated documentation files (the "Software"), to deal
     * in the Software without restriction."""
    docs = make_documents_df(
        spark,
        [
            (1, f"{generate_text(1)}\n \n{notice}"),
            (2, "Released under the stars, with poetic license."),
        ],
    )
    first, second = scan_licenses(docs).orderBy("doc_id").collect()
    assert [(match.block, match.label) for match in first.matches] == [(1, "mit")]
    assert first.mentions == second.mentions == second.matches == []


def test_plan_has_no_python_udfs_or_cross_joins(spark, odd_corpus, monkeypatch, capsys):
    monkeypatch.setattr(licenses, "materialise", lambda df: df)
    jobs.license_scan(spark, odd_corpus).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
