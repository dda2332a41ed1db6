"""Input-based task sizing for jobs whose data is much larger in memory than on disk.

Log text compresses about 10x in Parquet. With Spark's default split size and a fixed number of shuffle partitions, a
task that sorts or groups these rows holds gigabytes in memory, and more as the log grows.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Maximum compressed bytes read per task, and target input file bytes per shuffle partition.
SPLIT_BYTES = 32 * 2**20
PARTITION_BYTES = 8 * 2**20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SPLIT_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_UNKNOWN_SIZE = 2**63 - 1


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate one shuffle partition per `PARTITION_BYTES` of input, with the session's setting as the minimum."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    ]
    input_bytes = sum(size for size in sizes if size < _UNKNOWN_SIZE)
    return max(
        math.ceil(input_bytes / PARTITION_BYTES),
        int(rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY)),
    )


@contextmanager
def tasks_sized_for(rows: DataFrame) -> Iterator[None]:
    """Run the block with `estimate_partition_count(rows)` shuffle partitions and splits of at most `SPLIT_BYTES`.

    These settings are session-wide. The previous values are restored on exit.
    """
    conf = rows.sparkSession.conf
    parse_bytes = getattr(
        rows.sparkSession._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    settings = {
        key: min(parse_bytes(conf.get(key)), SPLIT_BYTES) for key in _SPLIT_SIZE_KEYS
    }
    settings[_SHUFFLE_PARTITIONS_KEY] = estimate_partition_count(rows)
    with session_settings(rows.sparkSession, settings):
        yield


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    """Override session-wide Spark settings for the duration of the block."""
    conf = spark.conf
    previous_settings = {key: conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
