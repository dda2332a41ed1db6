"""Training-ready token id matrices, built with best-fit packing to avoid splitting documents unnecessarily.

Based on Ding et al., "Fewer truncations improve language modeling", 2024.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelworks.llm.tokens import (
    SHARD_BYTES,
    Vocabulary,
    sort_longest_first,
    tokenize_into_shards,
)
from funnelworks.llm.words import ranks_within_groups

_SCHEMA = (
    "sequence_id bigint, n_tokens int, dtype string, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_starts array<bigint>"
)


def write_token_matrices(
    docs: DataFrame,
    output_path: str,
    vocabulary: Vocabulary,
    seq_len: int = 2048,
    pad_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, write them as Parquet to the new directory `output_path`, and read them back.

    Each row is one sequence. `input_ids` and `position_ids` each hold `seq_len` integers of NumPy type `dtype` as
    bytes, so any batch of rows can be decoded as a matrix; see `as_matrices`. Positions reset to 0 for each segment.
    `cu_seqlens` holds the segment boundaries from 0 to `n_tokens`; the remainder is padded with `pad_id` at position 0.
    `doc_ids` and `doc_starts` give each segment's source document and token offset. Shards of about `shard_bytes` of
    text are packed independently.

    Only documents longer than `seq_len` are split, into full sequences plus a remainder; no tokens are dropped. Null
    or empty text yields only the end-of-document token. Ties are broken by `doc_id`, so the output is deterministic.
    Duplicate rows are packed once per occurrence, and empty input produces an empty dataset.
    """
    token_dtype = vocabulary.dtype
    dtype = token_dtype if max(seq_len - 1, pad_id) < 2**16 else "<u4"

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = sort_longest_first(shard)
        sequence_ids = np.array(pack_best_fit(shard["length"].to_pylist(), seq_len))
        shard = shard.take(np.argsort(sequence_ids, kind="stable"))
        lengths = shard["length"].to_numpy()
        offsets = np.cumsum([0, *np.bincount(sequence_ids)], dtype=np.int32)
        n_tokens = np.add.reduceat(lengths, offsets[:-1], dtype=np.int32)
        token_mask = np.arange(seq_len) < n_tokens[:, None]
        input_ids = np.full(token_mask.shape, pad_id, dtype)
        position_ids = np.zeros(token_mask.shape, dtype)
        input_ids[token_mask] = np.frombuffer(
            b"".join(shard["ids"].to_pylist()), token_dtype
        )
        position_ids[token_mask] = ranks_within_groups(lengths)
        cu_seqlens = [
            np.cumsum([0, *seg_lens], dtype=np.int32)
            for seg_lens in np.split(lengths, offsets[1:-1])
        ]
        return pa.table(
            {
                "sequence_id": (shard["shard"][0].as_py() << 32)
                + np.arange(len(token_mask)),
                "n_tokens": n_tokens,
                "dtype": [dtype] * len(token_mask),
                "input_ids": [row.tobytes() for row in input_ids],
                "position_ids": [row.tobytes() for row in position_ids],
                "cu_seqlens": cu_seqlens,
                "doc_ids": pa.ListArray.from_arrays(
                    offsets, shard["doc_id"].combine_chunks()
                ),
                "doc_starts": pa.ListArray.from_arrays(
                    offsets, shard["start"].combine_chunks()
                ),
            }
        )

    packed = (
        tokenize_into_shards(docs, vocabulary, seq_len, shard_bytes)
        .groupBy("shard")
        .applyInArrow(pack_shard, _SCHEMA)
    )
    packed.write.parquet(output_path, compression="zstd")
    return docs.sparkSession.read.schema(_SCHEMA).parquet(output_path)


def as_matrices(sequences: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode a non-empty batch of sequences into `input_ids` and `position_ids` matrices, one row per sequence."""
    dtype = sequences["dtype"][0].as_py()
    input_ids, position_ids = (
        np.frombuffer(b"".join(sequences[name].to_pylist()), dtype).reshape(
            len(sequences), -1
        )
        for name in ("input_ids", "position_ids")
    )
    return input_ids, position_ids


def pack_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Assign each item to the fullest sequence it fits in, or to a new one, and return the sequence id per item."""
    tree = _FreeSpaceTree(capacity)
    assignments = []
    n_sequences = 0
    for length in lengths:
        sequence_id, free_space = tree.take_tightest(length) or (n_sequences, capacity)
        n_sequences = max(n_sequences, sequence_id + 1)
        tree.put(sequence_id, free_space - length)
        assignments.append(sequence_id)
    return assignments


class _FreeSpaceTree:
    """Segment tree that indexes open sequences by free space. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def put(self, sequence_id: int, free_space: int) -> None:
        """Insert a sequence, keyed by its free space."""
        self._sequences[free_space].append(sequence_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return its id and free space, or None if nothing fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._first_leaf
        sequence_id = self._sequences[free_space].pop()
        self._refresh(free_space)
        return sequence_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._largest[node] = free_space if self._sequences[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )
