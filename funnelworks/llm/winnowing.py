"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every character k-gram is hashed, and the minimum of every `window` consecutive hashes is selected with its position.
Two texts that share a passage of at least `window + k - 1` characters are guaranteed to share a selected hash, and
matches shorter than `k` are ignored. Characters are code points; ASCII whitespace and control characters are
skipped, and A to Z are lowercased.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_union,
    arrays_zip,
    arrow_udf,
    coalesce,
    concat,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from funnelworks.functions.columns import ColumnOrName, as_column
from funnelworks.llm.corpus import select_doc_texts, limit_arrow_batch_bytes
from funnelworks.llm.words import GOLDEN_GAMMA, run_starts, mix64

KGRAM_SIZE = 16
WINDOW_SIZE = 25

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def fingerprint_documents(
    docs: DataFrame, k: int = KGRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Return one `doc_id` and `fingerprint` per input row, including duplicates, without a shuffle."""
    limit_arrow_batch_bytes(docs.sparkSession)
    return select_doc_texts(docs).select(
        "doc_id", fingerprint("text", k, window).alias("fingerprint")
    )


def fingerprint(
    text: ColumnOrName, k: int = KGRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Return a text's selected `hashes` and the start `positions` of their k-grams, as 0-based code point offsets.

    Ties within a window go to the rightmost hash. A text with fewer than `window` k-grams is treated as one window,
    and a text with fewer than `k` characters as one k-gram. Null, empty or blank text has an empty fingerprint.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be positive")

    @arrow_udf("struct<hashes: array<bigint>, positions: array<int>>")
    def winnow_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [winnow(text.as_py() or "", k, window) for text in texts]
        hashes = pa.array([hashes for hashes, _ in fingerprints], pa.list_(pa.int64()))
        positions = pa.array(
            [positions for _, positions in fingerprints], pa.list_(pa.int32())
        )
        return pa.StructArray.from_arrays([hashes, positions], ["hashes", "positions"])

    return winnow_udf(text)


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    hashes = as_column(left)["hashes"], as_column(right)["hashes"]
    return coalesce(
        try_divide(size(array_intersect(*hashes)), size(array_union(*hashes))), lit(1.0)
    )


def shared_hash_positions(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the first occurrence of each shared hash in `left` (`position`) and `right` (`other_position`).

    Results are ordered by `position`. Matching takes a single sort of both fingerprints, regardless of their length.
    """
    left, right = as_column(left), as_column(right)

    # Encode left positions as -1 - position, so a hash's first occurrences in the two texts sort next to each other.
    signed_positions = concat(
        transform(left["positions"], lambda position: -1 - position), right["positions"]
    )
    hashes = concat(left["hashes"], right["hashes"])
    merged = sort_array(
        arrays_zip(hashes.alias("hash"), signed_positions.alias("place"))
    )

    def find_matches(entries: Column) -> Column:
        def match_next_entry(entry: Column, index: Column) -> Column:
            next_entry = get(entries, index + 1)
            is_match = (
                (entry["hash"] == next_entry["hash"])
                & (entry["place"] < 0)
                & (next_entry["place"] >= 0)
            )
            position = -1 - entry["place"]
            return when(
                is_match,
                struct(
                    position.alias("position"),
                    next_entry["place"].alias("other_position"),
                ),
            )

        return sort_array(array_compact(transform(entries, match_next_entry)))

    # Pass the merged array as a lambda argument so that it is evaluated once instead of once per entry.
    return transform(array(merged), find_matches)[0]


def winnow(text: str, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected hashes of a single text and their positions."""
    code_points = np.frombuffer(
        text.encode().lower().decode().encode("utf-32-le"), "<u4"
    )
    positions = np.flatnonzero(code_points > 32)
    if not len(positions):
        return np.empty(0, np.int64), np.empty(0, np.int32)
    hashes = rolling_hashes(code_points[positions], min(k, len(positions)))
    # Compare hashes by their upper 32 bits. The lower 32 hold the inverted index, so ties go to the rightmost hash.
    minima = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    span, window = 1, min(window, len(hashes))
    while step := min(span, window - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    selected_indices = (~minima[run_starts(minima)] & _LOW_32_BITS_MASK).view(np.int64)
    return hashes[selected_indices].view(np.int64), positions[selected_indices].astype(
        np.int32
    )


def rolling_hashes(code_points: np.ndarray, k: int) -> np.ndarray:
    """Compute the polynomial hash of every k-gram from the difference of two prefix sums."""
    sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        code_points * np.full(len(code_points), GOLDEN_GAMMA).cumprod(), out=sums[1:]
    )
    return mix64(
        (sums[k:] - sums[:-k])
        * np.full(len(code_points) - k + 1, _GOLDEN_GAMMA_INVERSE).cumprod()
    )
