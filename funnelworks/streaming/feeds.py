"""Streaming inputs for live tables: ingest new files from log directories, or replay stored logs."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from funnelworks.sources.crm import CATALOG_PREFIX, SCHEMAS, read_table, union_logs
from funnelworks.sources.folders import Folder
from funnelworks.streaming.live_table import LiveTable

# Maximum bytes read from each log per micro-batch, unless a single file is larger.
BATCH_BYTES = 4 * 2**30


def run_stream(
    spark: SparkSession,
    source: str,
    table: LiveTable,
    n_batches: int,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream all available log data from the source into the table and return its result.

    Log directories are read in place, `batch_bytes` at a time. A single file or a catalog table
    can't be streamed incrementally, so it is replayed in `n_batches` batches.
    """
    if not source.startswith(CATALOG_PREFIX) and all(
        Folder(spark, source).is_folder(f"{log}.parquet") for log in table.logs
    ):
        process_new_files(spark, source, table, batch_bytes)
    else:
        replay(spark, source, table, n_batches)
    return table.result()


def read_log_stream(
    spark: SparkSession, log_name: str, path: str, **options
) -> DataFrame:
    """Read a log's Parquet files at `path` as a stream. `options` are passed to Spark's file source."""
    return spark.readStream.schema(SCHEMAS[log_name]).options(**options).parquet(path)


def process_new_files(
    spark: SparkSession, source: str, table: LiveTable, batch_bytes: int
) -> None:
    """Process the files added to the source's log directories since the last run, oldest first."""
    paths = {log: f"{source}/{log}.parquet" for log in table.logs}
    streams = {
        log: read_log_stream(spark, log, path, maxBytesPerTrigger=batch_bytes)
        for log, path in paths.items()
    }
    table.writer(union_logs(streams)).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(spark: SparkSession, source: str, table: LiveTable, n_batches: int) -> None:
    """Replay the source's stored logs into the table in arrival order, in batches of similar size.

    Rows not covered by an earlier replay are staged as batches under the table's directory and processed one at a
    time, after any batches left pending by an interrupted replay.
    """
    replay_dir = Folder(spark, f"{table.target}/replay")
    _stage_replay_batches(
        union_logs({log: read_table(spark, source, log) for log in table.logs}),
        table,
        replay_dir,
        n_batches,
    )
    streams = {
        log: read_log_stream(
            spark, log, f"{replay_dir.path}/arrived/*/*/log_name={log}"
        )
        for log in table.logs
    }
    query = table.writer(union_logs(streams)).start()
    try:
        query.processAllAvailable()
        for batch_path in _list_batches(replay_dir, "waiting"):
            replay_dir.make(f"arrived/{batch_path.partition('/')[0]}")
            replay_dir.rename(f"waiting/{batch_path}", f"arrived/{batch_path}")
            query.processAllAvailable()
    finally:
        query.stop()


def _stage_replay_batches(
    logs_df: DataFrame, table: LiveTable, replay_dir: Folder, n_batches: int
) -> None:
    """Stage a numbered set of pending batches. Duplicates of earlier rows are dropped, as no live table counts them."""
    logs_df = logs_df.select(
        *dict.fromkeys(["log_name", "ts_captured", *table.columns])
    )
    for subdir in ("waiting", "arrived"):
        replay_dir.make(subdir)
        if _list_batches(replay_dir, subdir):
            staged_df = logs_df.sparkSession.read.schema(logs_df.schema).parquet(
                f"{replay_dir.path}/{subdir}"
            )
            logs_df = logs_df.subtract(staged_df.select(logs_df.columns))
    temp_dir = f"draft-{uuid.uuid4().hex}"
    _with_batch_numbers(logs_df, n_batches).write.partitionBy(
        "batch", "log_name"
    ).parquet(f"{replay_dir.path}/{temp_dir}")
    replay_dir.rename(temp_dir, f"waiting/cut={len(replay_dir.names('waiting')):06d}")


def _list_batches(replay_dir: Folder, subdir: str) -> list[str]:
    paths = [
        f"{run_dir}/{name}"
        for run_dir in replay_dir.names(subdir)
        for name in replay_dir.names(f"{subdir}/{run_dir}")
    ]
    return [path for path in paths if "/batch=" in path]


def _with_batch_numbers(logs_df: DataFrame, n_batches: int) -> DataFrame:
    upper_bounds = percentile_approx(
        "ts_captured", [(i + 1) / n_batches for i in range(n_batches)], 100
    )
    batch_number_sql = (
        "lpad(size(filter(batch_ends, batch_end -> batch_end < ts_captured)), 6, '0')"
    )
    return logs_df.withColumn(
        "batch_ends", logs_df.agg(upper_bounds).scalar()
    ).withColumn("batch", expr(batch_number_sql))
