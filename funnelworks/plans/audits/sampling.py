"""Sample leads for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.times import week_start


def draw_stratified_sample(transitions: DataFrame, per_stratum: int) -> DataFrame:
    """Sample leads from each week, funnel and stage entered, ordered by a hash of the week and lead id.

    The sample is deterministic, varies by week and isn't biased towards leads with many rows.
    """
    stratum_keys = ["dt", "pipeline_id", "status_id"]
    leads = (
        transitions.fillna("", "pipeline_id")
        .groupBy(
            week_start("updated_at_dt").alias("dt"), "pipeline_id", "status_id", "id"
        )
        .agg(*named_exprs(entered_at="min(updated_at_dt)"))
    )
    # Count `entered_at` so that both uses of `leads` need the same columns and can reuse one shuffle.
    stratum_sizes = leads.groupBy(*stratum_keys).agg(
        *named_exprs(stratum_leads="count(entered_at)")
    )
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        expr("sha2(concat(CAST(dt AS string), '|', id), 256)")
    )
    return (
        leads.filter("dt IS NOT NULL AND status_id IS NOT NULL")
        .withColumn("draw_no", row_number().over(sample_window))
        .filter(col("draw_no") <= per_stratum)
        .join(stratum_sizes, stratum_keys)
        .select(*stratum_keys, "draw_no", "id", "entered_at", "stratum_leads")
    )
