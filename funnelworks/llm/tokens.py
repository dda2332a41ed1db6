"""Tokenize documents, split them into segments that fit a sequence, and hash-partition those into bounded shards."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from tokenizers import Tokenizer

from funnelworks.llm.corpus import select_doc_texts, map_texts
from funnelworks.llm.words import (
    TokenizedTexts,
    ranks_within_groups,
    run_starts,
    iter_text_chunks,
)

SHARD_BYTES = 4 * 2**20

# Per-row overhead added to the text size, so that shards of empty texts are also bounded.
_ROW_BYTES = 64
# Duplicate rows are salted by occurrence number and, beyond this threshold, also by partition id.
_FEW_REPEATS = 16
# A worker resets its word cache when it exceeds this size.
_CACHE_BYTES = 80 * 2**20
_CHUNK_BYTES = 2**20
_SPACING_PROBE = " One two,  three\tfour\n\nfive\r\n6\x0b7\x0c's  "

# A plain word consists of Latin or Cyrillic letters with optional trailing punctuation.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿЁА-яё]"
_MARK = "[!-&(-/:;?]"
_PLAIN_WORD_PATTERN = re.compile(f"({_LETTER}+)({_MARK}*)")

# Byte-to-Unicode mapping of byte-level vocabularies: printable bytes map to themselves, the rest to 256 onward.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_CHARACTERS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class Vocabulary:
    """A tokenizer definition for the `tokenizers` library and its end-of-document token id.

    A relative `path` is resolved against the `TOKENIZER_DIR` environment variable. The file is read on the driver
    and sent to the executors. `dtype` is little-endian uint16 if every token id fits, otherwise uint32.
    """

    def __init__(self, path: str, end_id: int):
        self.definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        self.end_id = end_id
        max_id = max(end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
        self.dtype = "<u2" if max_id < 2**16 else "<u4"


def tokenize_into_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into segments of `max_length` plus a remainder.

    Each segment has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`, `ids` (bytes in the
    vocabulary's `dtype`) and `shard`. Segments are hash-partitioned into shards of about `shard_bytes` of text, which
    avoids skew from a single source, a long document or a heavily duplicated row. Shard assignment can depend on the
    input partitioning only for duplicate rows.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    texts = select_doc_texts(docs)
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    # Each worker process deserializes the broadcast once, so its tasks reuse the same encoder and word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    dtype = np.dtype(vocabulary.dtype)
    end_id = vocabulary.end_id

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = worker_state.value.pop("encoder", None) or _Encoder(
            worker_state.value["definition"], dtype, end_id
        )
        doc_counts = Counter()
        partition_id = TaskContext.get().partitionId()
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            segments = []
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
            ):
                salt = doc_counts[doc_id] + (
                    partition_id << 32 if doc_counts[doc_id] >= _FEW_REPEATS else 0
                )
                doc_counts[doc_id] += 1
                for start in range(0, len(ids), max_length):
                    segment = ids[start : start + max_length]
                    segments.append(
                        (doc_id, start, len(segment), len(ids), segment.tobytes(), salt)
                    )
            yield pa.record_batch(
                list(zip(*segments)),
                ["doc_id", "start", "length", "doc_tokens", "ids", "salt"],
            )
        worker_state.value["encoder"] = encoder

    shard = pmod(
        xxhash64("doc_id", "start", "salt"), lit(math.ceil(total_bytes / shard_bytes))
    )
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, salt bigint"
    return (
        map_texts(texts, tokenize_partition, schema)
        .withColumn("shard", shard)
        .drop("salt")
    )


def sort_longest_first(segments: pa.Table) -> pa.Table:
    """Sort a shard's segments by descending length, breaking ties independently of input order."""
    return segments.sort_by(
        [
            ("length", "descending"),
            *[(name, "ascending") for name in ("doc_id", "start", "ids")],
        ]
    )


class _Encoder:
    """Encodes texts on executors, with two fast paths that are enabled only if probe inputs give identical results.

    If the tokenizer ignores whitespace, each distinct word is encoded once and cached. If it only lowercases plain
    words and splits off their punctuation, those words are passed directly to its model, which is three times as fast.
    """

    def __init__(self, definition: str, dtype: np.dtype, end_id: int):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._dtype = dtype
        self._end = np.array([end_id], dtype)
        self._known = _WordTokenCache(dtype)
        per_word_ids = chain.from_iterable(map(self._ids, _SPACING_PROBE.split()))
        self._drops_white_space = self._ids(_SPACING_PROBE) == list(per_word_ids)
        self._takes_plain_words = all(
            self._plain_ids(word) == self._ids(word) for word in self._plain_probes()
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, with the end-of-document id appended."""
        encoded = (
            self._ids_by_word(TokenizedTexts(texts))
            if self._drops_white_space
            else None
        )
        if encoded is None:
            encoded = [
                np.array(self._ids(text), self._dtype) for text in texts.to_pylist()
            ]
        return [np.concatenate([ids, self._end]) for ids in encoded]

    def _ids_by_word(self, words: TokenizedTexts) -> list[np.ndarray] | None:
        """Encode each text using the word cache. Return None if the secondary hash detects a collision."""
        if self._known.n_bytes > _CACHE_BYTES:
            self._known = _WordTokenCache(self._dtype)
        cache = self._known
        hashes, checksums = words.exact_hashes()
        order = np.argsort(hashes)
        is_first = run_starts(hashes[order])
        distinct_indices = order[is_first]
        distinct_entries = cache.find(hashes[distinct_indices])
        miss_indices = distinct_indices[distinct_entries < 0]
        ids = list(
            map(
                self._plain_ids if self._takes_plain_words else self._ids,
                words.spelled(miss_indices),
            )
        )
        distinct_entries[distinct_entries < 0] = cache.add(
            hashes[miss_indices], checksums[miss_indices], ids
        )
        entries = np.empty_like(order)
        entries[order] = distinct_entries[np.cumsum(is_first) - 1]
        return (
            cache.ids_of(entries, words.counts)
            if (cache.checks[entries] == checksums).all()
            else None
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _plain_ids(self, word: str) -> list[int]:
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return self._ids(word)
        letters, punctuation = match.groups()
        tokens = self._model.tokenize(
            letters.lower().encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        )
        return [
            token.id
            for token in (
                tokens + self._model.tokenize(punctuation) if punctuation else tokens
            )
        ]

    def _plain_probes(self) -> list[str]:
        """Build probe words covering every letter, punctuation pair and added token (these bypass the model)."""
        characters = "".join(map(chr, range(0x500)))
        letters = re.findall(_LETTER, characters)
        punctuation = re.findall(_MARK, characters)
        return [
            *(f"{letter}a{letter}{letter}" for letter in letters),
            *(
                f"Word{first}{second}"
                for first in punctuation
                for second in punctuation
            ),
            *(
                f"a{token.content}"
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
        ]


class _WordTokenCache:
    """Cache of token ids per word. Uses flat arrays, which are much smaller than a dict and faster for bulk lookups."""

    def __init__(self, dtype: np.dtype):
        self._sorted_hashes = np.empty(0, np.uint64)
        self._their_entries = np.empty(0, np.int64)
        self.checks = np.empty(0, np.uint64)
        self._bounds = np.zeros(1, np.int64)
        self._ids = np.empty(0, dtype)

    @property
    def n_bytes(self) -> int:
        """Memory usage in bytes."""
        return 4 * self.checks.nbytes + self._ids.nbytes

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry index for each hash, or -1 on a cache miss."""
        if not len(self.checks):
            return np.full(len(hashes), -1)
        indices = np.searchsorted(self._sorted_hashes, hashes).clip(
            max=len(self.checks) - 1
        )
        return np.where(
            self._sorted_hashes[indices] == hashes, self._their_entries[indices], -1
        )

    def add(
        self, sorted_hashes: np.ndarray, checksums: np.ndarray, ids: list[list[int]]
    ) -> np.ndarray:
        """Append new words to the cache and return their entry indices."""
        entries = len(self.checks) + np.arange(len(ids))
        insert_indices = np.searchsorted(self._sorted_hashes, sorted_hashes)
        lengths = np.fromiter(map(len, ids), np.int64)
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insert_indices, sorted_hashes
        )
        self._their_entries = np.insert(self._their_entries, insert_indices, entries)
        self.checks = np.concatenate([self.checks, checksums])
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + np.cumsum(lengths)]
        )
        self._ids = np.concatenate(
            [self._ids, np.fromiter(chain.from_iterable(ids), self._ids.dtype)]
        )
        return entries

    def ids_of(self, entries: np.ndarray, word_counts: np.ndarray) -> list[np.ndarray]:
        """Concatenate the entries' token ids and split them into one array per text according to `word_counts`."""
        starts = self._bounds[entries]
        lengths = self._bounds[entries + 1] - starts
        split_indices = np.concatenate([[0], np.cumsum(lengths)])[
            np.cumsum(word_counts)[:-1]
        ]
        return np.split(
            self._ids[np.repeat(starts, lengths) + ranks_within_groups(lengths)],
            split_indices,
        )
