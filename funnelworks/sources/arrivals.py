"""Detect new or changed log periods for incremental loads by comparing digests per ingestion period."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, xxhash64


def get_changed_period_digests(
    log: DataFrame, period: Column, previous_digests: dict[str, str]
) -> dict[date, str]:
    """Return the period digests that are new or differ from `previous_digests` (keyed by date), oldest first.

    `period` is a date derived from the ingestion time. A digest covers all columns, is sensitive to duplicate rows
    and is independent of row order.
    """
    # xxhash64 hashes values in sequence but skips nulls, so add null indicators to distinguish which columns are null.
    row_hash = xxhash64(*log.columns, *map(isnull, log.columns)).cast("decimal(20)")
    digests = (
        log.groupBy(period).agg(concat_ws(":", count("*"), F.sum(row_hash))).collect()
    )
    return {
        start: digest
        for start, digest in sorted(digests)
        if previous_digests.get(str(start)) != digest
    }
