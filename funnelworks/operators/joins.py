"""Join helpers for small tables and skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, octet_length

from funnelworks.sources.folders import materialise

SMALL_BYTES = 2 * 2**20

# Number of most frequent keys to join by broadcast. Every other key accounts for less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000
_KEY_BYTES = 256


def broadcast_if_small(config_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame derived from a config table if it is small; otherwise let Spark choose.

    Config tables have so few keys that shuffling a log by them would leave most executors idle, so this ignores the
    session's broadcast threshold. Size is estimated from the underlying files; an unknown size is treated as large.
    """
    size_bytes = int(
        str(config_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    return broadcast(config_df) if size_bytes <= SMALL_BYTES else config_df


def skew_join(df: DataFrame, lookup_df: DataFrame, key: str, n_rows: str) -> DataFrame:
    """Inner join `df` to `lookup_df`, which has one row per key with the key's frequency in the column `n_rows`.

    Lookup rows for the `HOT_KEYS` most frequent keys are broadcast, so their matches in `df` are not shuffled. To
    limit the broadcast to a few megabytes, non-key lookup columns must be numeric, and oversized keys fall back to
    the shuffle join.
    """
    lookup_df = materialise(lookup_df)
    short_keys_df = lookup_df.filter(
        octet_length(col(key).cast("string")) <= _KEY_BYTES
    )
    hot_keys_df = broadcast(short_keys_df.orderBy(desc(n_rows), key).limit(HOT_KEYS))
    return df.join(hot_keys_df, key).union(
        df.join(hot_keys_df, key, "left_anti").join(lookup_df, key)
    )
