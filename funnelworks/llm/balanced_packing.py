"""Pack documents into full sequences with approximately equal training cost."""

import math
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelworks.llm.tokens import (
    SHARD_BYTES,
    Vocabulary,
    sort_longest_first,
    tokenize_into_shards,
)

_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "cost double, ids binary"
)


def pack_by_cost(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    hidden_size: int = 1024,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack all document tokens into sequences of at most `capacity` tokens, and return one row per chunk.

    Each chunk has `doc_id`, `start` within its document, `length`, `doc_tokens`, `sequence_id`, `offset` within that
    sequence, `cost`, and token `ids` encoded as little-endian uint32. `sequence_id` is the shard id times 2**32
    plus the sequence's index within the shard.

    Attention is restricted to each chunk, so for a transformer of width `hidden_size`, n tokens cost about
    n + n**2 / (12 * hidden_size) times the dense layers' per-token cost. Each shard of about `shard_bytes` of text is
    packed by `balance_sequences` into the minimum number of sequences, leaving less than one sequence of padding.

    Null or empty text yields only the EOS token, and long texts are split without truncation. Ties are broken by
    `doc_id` for deterministic output. Duplicate rows are each packed, and empty input produces no sequences.
    """
    quadratic = 1 / (12 * hidden_size)
    dtype = vocabulary.dtype

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = sort_longest_first(shard)
        placements = list(
            balance_sequences(shard["length"].to_pylist(), capacity, quadratic)
        )
        item_indices, starts, lengths, sequence_indices, offsets = np.array(
            placements
        ).T
        token_ids = [
            np.frombuffer(chunk, dtype).astype("<u4")
            for chunk in shard["ids"].to_pylist()
        ]
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(item_indices),
                "start": shard["start"].to_numpy()[item_indices] + starts,
                "length": lengths,
                "doc_tokens": shard["doc_tokens"].take(item_indices),
                "sequence_id": (shard["shard"][0].as_py() << 32) + sequence_indices,
                "offset": offsets,
                "cost": lengths + quadratic * lengths**2,
                "ids": [
                    token_ids[idx][start : start + length].tobytes()
                    for idx, start, length, _, _ in placements
                ],
            }
        )

    return (
        tokenize_into_shards(docs, vocabulary, capacity, shard_bytes)
        .groupBy("shard")
        .applyInArrow(pack_shard, _SCHEMA)
    )


def balance_sequences(
    lengths: list[int], capacity: int, quadratic: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily assign items, longest first, to the lowest-cost sequence with enough free capacity.

    An item that fits in no sequence is split: the first part fills the sequence with the most free capacity, and the
    remainder is requeued by length. Yields (item index, start in item, length, sequence index, offset in sequence).
    """
    pending = [(-length, item_idx, 0) for item_idx, length in enumerate(lengths)]
    heapify(pending)
    # Item lengths never increase, so a sequence in the cost heap stays eligible until it is assigned an item.
    cost_heap: list[tuple[float, int, int]] = []
    usage_heap = [
        (0, sequence_idx, 0.0)
        for sequence_idx in range(math.ceil(sum(lengths) / capacity))
    ]
    while pending:
        neg_length, item_idx, start = heappop(pending)
        length = -neg_length
        while usage_heap and usage_heap[0][0] + length <= capacity:
            used_tokens, sequence_idx, cost = heappop(usage_heap)
            heappush(cost_heap, (cost, sequence_idx, used_tokens))
        if cost_heap:
            cost, sequence_idx, used_tokens = heappop(cost_heap)
        else:
            used_tokens, sequence_idx, cost = heappop(usage_heap)
            free_capacity = capacity - used_tokens
            heappush(pending, (free_capacity - length, item_idx, start + free_capacity))
            length = free_capacity
        yield item_idx, start, length, sequence_idx, used_tokens
        heappush(
            usage_heap,
            (used_tokens + length, sequence_idx, cost + length + quadratic * length**2),
        )
