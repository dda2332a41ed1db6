"""Test winnowing against a brute-force sliding window search, and verify its detection guarantee."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from funnelworks.llm.corpus import read_corpus
from funnelworks.llm.winnowing import (
    WINDOW_SIZE,
    KGRAM_SIZE,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    rolling_hashes,
    shared_hash_positions,
    winnow,
)
from tests.llm.corpora import make_documents_df, generate_text, read_document_rows
from tests.support import collect_sorted_rows

TEXT_STRATEGY = st.text("aAb🚀 \n", max_size=60)


@settings(database=None, deadline=None)
@given(TEXT_STRATEGY, st.integers(1, 4), st.integers(1, 9))
def test_selects_rightmost_minimum_hash_in_each_window(text, k, window_size):
    char_positions = [
        position for position, character in enumerate(text) if not character.isspace()
    ]
    code_points = np.array(
        [ord(text[position].lower()) for position in char_positions], np.uint32
    )
    k = min(k, len(char_positions))
    hashes = [
        int(rolling_hashes(code_points[i : i + k], k)[0])
        for i in range(len(char_positions) - k + 1)
        if char_positions
    ]
    windows = [
        range(i, min(i + window_size, len(hashes)))
        for i in range(max(len(hashes) - window_size + 1, 1))
        if char_positions
    ]
    expected_indices = sorted(
        {min(reversed(window), key=hashes.__getitem__) for window in windows}
    )
    selected_hashes, positions = winnow(text, max(k, 1), window_size)
    assert selected_hashes.view(np.uint64).tolist() == [
        hashes[i] for i in expected_indices
    ]
    assert positions.tolist() == [char_positions[i] for i in expected_indices]


@settings(database=None, deadline=None)
@given(
    st.text(
        "abc",
        min_size=KGRAM_SIZE + WINDOW_SIZE - 1,
        max_size=KGRAM_SIZE + WINDOW_SIZE - 1,
    ),
    st.tuples(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY),
)
def test_always_detects_shared_passage_of_guaranteed_length(passage, context):
    first_hashes, _ = winnow(context[0] + passage + context[1], KGRAM_SIZE, WINDOW_SIZE)
    second_hashes, _ = winnow(
        context[2] + " ".join(passage.upper()) + context[3], KGRAM_SIZE, WINDOW_SIZE
    )
    assert set(first_hashes) & set(second_hashes)


def test_fingerprints_full_text_of_every_row(spark, corpus):
    actual_df = fingerprint_documents(read_corpus(spark, corpus)).select(
        "doc_id", "fingerprint.*"
    )
    expected = [
        (row["doc_id"], *map(list, winnow(row["text"], KGRAM_SIZE, WINDOW_SIZE)))
        for row in read_document_rows(corpus)
    ]
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_similarity_and_shared_positions_identify_common_passage(spark):
    text = f"{generate_text(1)} {generate_text(2)}"
    other_texts = [
        text.replace(" ", "\n").replace("ka", "KA"),
        f"🚀 {generate_text(2)} {generate_text(3)}",
        generate_text(4),
        None,
    ]
    docs_df = make_documents_df(
        spark,
        [
            *((n, text, other_text) for n, other_text in enumerate(other_texts)),
            (9, None, " "),
        ],
    )
    fingerprints_df = docs_df.select(
        "doc_id", fingerprint("text").alias("own"), fingerprint("source").alias("other")
    )
    comparisons = fingerprints_df.select(
        "doc_id",
        jaccard_similarity("own", "other"),
        shared_hash_positions("own", "other"),
    ).collect()
    _, similarities, positions = zip(*sorted(comparisons))
    assert (
        similarities[0] == similarities[4] == 1
        and 0.2 < similarities[1] < 0.45
        and similarities[2] == similarities[3] == 0
    )
    assert positions[1] and all(
        text[start : start + KGRAM_SIZE]
        == other_texts[1][other_start : other_start + KGRAM_SIZE]
        for start, other_start in positions[1]
    )


def test_shared_positions_use_first_occurrence_of_each_hash_even_in_long_fingerprints(
    spark,
):
    def make_fingerprint(hashes_sql):
        return expr(
            f"named_struct('hashes', {hashes_sql}, 'positions', transform({hashes_sql}, (value, index) -> index))"
        )

    def get_shared_positions(first_sql, second_sql):
        return (
            spark.range(1)
            .select(
                shared_hash_positions(
                    make_fingerprint(first_sql), make_fingerprint(second_sql)
                )
            )
            .first()[0]
        )

    assert get_shared_positions(
        "array(7L, -3L, 7L, 5L, -3L)", "array(9L, -3L, -3L, 7L, 7L)"
    ) == [(0, 3), (1, 1)]
    assert get_shared_positions("array(1L, 1L)", "array(2L, 2L)") == []
    assert get_shared_positions("sequence(0L, 200000L)", "sequence(200000L, 0L)") == [
        (n, 200_000 - n) for n in range(200_001)
    ]
