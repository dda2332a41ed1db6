"""64-bit hashes of words and word n-grams, computed on executors in cache-sized chunks of texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 512

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 2**18
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, so that memory usage scales with the longest `text`, not the batch size."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Equivalent to `np.unique`, but several times faster on hashes."""
    values = np.sort(values)
    return values[run_starts(values)]


def ranks_within_groups(group_sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its group, given the sizes of consecutive groups."""
    return np.arange(group_sizes.sum()) - np.repeat(
        np.cumsum(group_sizes) - group_sizes, group_sizes
    )


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    `counts` holds the word count per text. `rows` (text index), `first_bytes` and `last_bytes` have one entry per word.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        joined = b" ".join([b"", *encoded, b" " * 8])
        data = np.frombuffer(joined, np.uint8)
        is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
        starts, ends = (
            (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1)
            .reshape(-1, 2)
            .T
        )
        text_ends = np.cumsum([len(text) + 1 for text in encoded])
        self.counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        self.rows = np.repeat(np.arange(len(encoded)), self.counts)
        self.first_bytes = data[starts]
        self.last_bytes = data[ends - 1]
        self._joined = joined
        self._starts = starts
        self._ends = ends

    def hashes(self) -> np.ndarray:
        """Return a hash of each word, ignoring ASCII case."""
        return _run_sums(*self._hashed_parts(self._joined.lower()))

    def exact_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two case-sensitive hashes of each word."""
        blocks, ends = self._hashed_parts(self._joined)
        return _run_sums(blocks, ends), _run_sums(mix64(blocks), ends) + (
            self._ends - self._starts
        ).view(np.uint64)

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Return the words at the given indices as strings."""
        spans = zip(self._starts[indices].tolist(), self._ends[indices].tolist())
        return [self._joined[start:end].decode() for start, end in spans]

    def ngrams(self, symbols: np.ndarray, max_n: int) -> list[np.ndarray]:
        """For each n up to `max_n`, hash the n-gram of symbols starting at each word, truncated at its text's end."""
        indices = np.arange(len(symbols)) + (max_n - 1) * self.rows
        padded = np.zeros(len(symbols) + (max_n - 1) * len(self.counts), np.uint64)
        padded[indices] = symbols
        ngram_hashes = [symbols]
        for offset in range(1, max_n):
            ngram_hashes.append(
                ngram_hashes[-1] * GOLDEN_GAMMA + padded[offset:][indices]
            )
        return ngram_hashes

    def shingle_sets(self, shingle_size: int) -> list[np.ndarray]:
        """Return the sorted, distinct word shingle hashes of each text.

        A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
        """
        n_shingles = np.minimum(
            self.counts, np.maximum(self.counts - shingle_size + 1, 1)
        )
        shingle_hashes = self.ngrams(self.hashes(), shingle_size)[-1]
        text_starts = np.cumsum(self.counts) - self.counts
        return [
            sorted_distinct(shingle_hashes[start : start + n])
            for start, n in zip(text_starts, n_shingles)
        ]

    def _hashed_parts(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hash each 8-byte block of a word together with its distance from the end of the word.

        Return the block hashes and the index of each word's last block.
        """
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        lengths = self._ends - self._starts
        n_blocks = (lengths + 7) >> 3
        offsets = 8 * ranks_within_groups(n_blocks)
        bytes_left = (np.repeat(lengths, n_blocks) - offsets).view(np.uint64)
        blocks = uint64_view[np.repeat(self._starts, n_blocks) + offsets] << (
            64 - 8 * np.minimum(bytes_left, 8)
        )
        return mix64(blocks + GOLDEN_GAMMA * bytes_left), np.cumsum(n_blocks) - 1


def _run_sums(values: np.ndarray, last_indices: np.ndarray) -> np.ndarray:
    return np.diff(np.cumsum(values)[last_indices], prepend=np.uint64(0))
