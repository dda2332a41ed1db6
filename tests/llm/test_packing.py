"""Test both packers: exact token ID round trips, and placement decisions against brute force."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from funnelworks.llm import jobs, tokens
from funnelworks.llm.balanced_packing import balance_sequences, pack_by_cost
from funnelworks.llm.corpus import read_corpus
from funnelworks.llm.token_matrices import (
    as_matrices,
    pack_best_fit,
    write_token_matrices,
)
from funnelworks.llm.tokens import Vocabulary, tokenize_into_shards
from funnelworks.llm.words import TokenizedTexts
from tests.llm.corpora import make_documents_df, generate_text, read_document_rows
from tests.support import assert_tables_equal, collect_sorted_rows


def get_expected_tokens(rows, vocabulary):
    """Return the expected count of each (doc_id, position, token_id) and the token IDs of each document."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    ids_by_doc = {
        row["doc_id"]: tokenizer.encode(row["text"], add_special_tokens=False).ids
        for row in rows
    }
    ids_by_doc = {
        doc_id: [*token_ids, vocabulary.end_id]
        for doc_id, token_ids in ids_by_doc.items()
    }
    return (
        Counter(
            (row["doc_id"], *token)
            for row in rows
            for token in enumerate(ids_by_doc[row["doc_id"]])
        ),
        ids_by_doc,
    )


def unpack_sequences(sequences, seq_len, pad_id=0):
    """Count each (doc_id, position, token_id) in packed sequences, asserting that positions and padding are valid."""
    token_counts = Counter()
    for row, ids, positions in zip(
        sequences.to_pylist(), *(as_matrices(sequences) if len(sequences) else ([], []))
    ):
        bounds = row["cu_seqlens"]
        n_tokens = row["n_tokens"]
        assert (len(ids), bounds[0], bounds[-1]) == (seq_len, 0, n_tokens)
        assert (ids[n_tokens:] == pad_id).all() and not positions[n_tokens:].any()
        for doc_id, start, low, high in zip(
            row["doc_ids"], row["doc_starts"], bounds, bounds[1:]
        ):
            assert start % seq_len == 0 and positions[low:high].tolist() == list(
                range(high - low)
            )
            token_counts.update(
                (doc_id, *token) for token in enumerate(ids[low:high].tolist(), start)
            )
    return token_counts


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(jobs.TOKENIZER, jobs.EOS_TOKEN_ID)


def test_matrices_contain_each_token_exactly_once(
    spark, corpus, sample_source, vocabulary
):
    sequences = jobs.token_matrices(spark, corpus).toArrow()
    expected, _ = get_expected_tokens(read_document_rows(corpus), vocabulary)
    assert unpack_sequences(sequences, 2048) == expected
    if corpus == sample_source:
        assert expected.total() > 0.99 * 2048 * len(sequences)


def test_round_trip_with_whitespace_preserving_tokenizer_and_32_bit_ids(
    spark, tmp_path
):
    rows = [(n, f" {generate_text(n, 5 * n)}\n\n  end") for n in range(30)]
    large_vocabulary = Vocabulary("byte_bpe_50k.json", end_id=70_000)
    written_df = write_token_matrices(
        make_documents_df(spark, rows),
        str(tmp_path / "ids"),
        large_vocabulary,
        64,
        pad_id=9,
        shard_bytes=2_000,
    )
    expected, _ = get_expected_tokens(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], large_vocabulary
    )
    assert unpack_sequences(written_df.toArrow(), 64, pad_id=9) == expected
    assert written_df.select("sequence_id").distinct().count() == written_df.count()


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 16)), st.integers(16, 33))
def test_segment_tree_finds_best_fit_sequence(lengths, capacity):
    free_space = []
    for length, sequence in zip(lengths, pack_best_fit(lengths, capacity), strict=True):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        assert free_space[sequence] == min(
            space for space in free_space if space >= length
        )
        free_space[sequence] -= length


def test_balanced_packing_contains_each_token_exactly_once_without_gaps(
    spark, corpus, vocabulary
):
    expected, ids_by_doc = get_expected_tokens(read_document_rows(corpus), vocabulary)
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for chunk in jobs.balanced_packing(spark, corpus).orderBy("offset").collect():
        token_ids = ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(np.array(token_ids, "<u4")),
            len(ids_by_doc[chunk.doc_id]),
        )
        assert (chunk.offset, chunk.length) == (
            sequence_lengths[chunk.sequence_id],
            len(token_ids),
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
        actual.update(
            (chunk.doc_id, *token) for token in enumerate(token_ids, chunk.start)
        )
    assert actual == expected
    assert (
        max(sequence_lengths.values(), default=0) <= 2048
        and 2048 * len(sequence_lengths) - expected.total() < 2048
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20)))
def test_assigns_longest_item_to_lowest_cost_sequence_with_capacity(lengths):
    remaining = list(lengths)
    n_sequences = -(-sum(lengths) // 20)
    used = [0] * n_sequences
    costs = [0.0] * n_sequences
    for item, item_offset, length, sequence, offset in balance_sequences(
        lengths, 20, quadratic=0.25
    ):
        assert (remaining[item], item_offset, offset) == (
            max(remaining),
            lengths[item] - remaining[item],
            used[sequence],
        )
        if candidate_costs := [
            costs[candidate]
            for candidate in range(n_sequences)
            if used[candidate] + remaining[item] <= 20
        ]:
            assert (costs[sequence], length) == (min(candidate_costs), remaining[item])
        else:
            assert (offset, length) == (min(used), 20 - offset)
        remaining[item] -= length
        used[sequence] += length
        costs[sequence] += length + 0.25 * length**2
    assert not any(remaining) and max(used, default=0) <= 20


@pytest.mark.parametrize("trouble", ["no memory", "colliding hashes"])
def test_word_cache_does_not_change_token_ids(vocabulary, monkeypatch, trouble):
    original_hashes = TokenizedTexts.exact_hashes
    if trouble == "no memory":
        monkeypatch.setattr(tokens, "_CACHE_BYTES", 0)
    else:
        monkeypatch.setattr(
            TokenizedTexts,
            "exact_hashes",
            lambda words: (original_hashes(words)[0] >> 60, original_hashes(words)[1]),
        )
    encoder = tokens._Encoder(vocabulary.definition, np.dtype("<u2"), end_id=1)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for texts in (
        ["", " "],
        ["one"],
        [generate_text(1), "", generate_text(2)],
        [f"{generate_text(2)} \xa0 ~ One"],
    ):
        expected = [[*tokenizer.encode(text).ids, 1] for text in texts]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_encoder_fast_paths_match_tokenizer_for_any_text(vocabulary):
    encoder = tokens._Encoder(vocabulary.definition, np.dtype("<u2"), end_id=1)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert encoder._drops_white_space and encoder._takes_plain_words

    @settings(database=None, deadline=None, max_examples=400)
    @given(
        st.lists(
            st.text() | st.text("aZsÉßÿЁя×İΣ\u0301\x1c\x85 \n.,!'\"1<|"), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [[*tokenizer.encode(text).ids, 1] for text in texts]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected

    assert_matches_tokenizer()


def test_packing_does_not_depend_on_partitions_or_other_columns(spark, vocabulary):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n % 7, 30)) for n in range(40)]
    )
    packed_df = pack_by_cost(docs_df, vocabulary, 128, shard_bytes=3_000)
    assert_tables_equal(
        packed_df,
        pack_by_cost(
            docs_df.select("doc_id", "text").repartition(3),
            vocabulary,
            128,
            shard_bytes=3_000,
        ),
    )


def test_duplicate_rows_and_long_documents_do_not_skew_shards(
    spark, odd_corpus, vocabulary
):
    for docs_df in (
        make_documents_df(spark, [(1, "again")] * 400),
        read_corpus(spark, odd_corpus).filter("doc_id = 6"),
    ):
        shard_sizes = Counter(
            collect_sorted_rows(
                tokenize_into_shards(docs_df, vocabulary, 64, shard_bytes=3_000),
                "shard",
            )
        )
        assert max(shard_sizes.values()) < 0.25 * shard_sizes.total()
