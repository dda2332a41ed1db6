"""Funnel conversion report and dashboard totals. Both accept the stored snapshot table or a pre-aggregated one."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_format,
    expr,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    try_element_at,
    when,
)

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.statuses import LOST, WON, is_lost
from funnelworks.functions.text import parse_bigint
from funnelworks.operators.ladders import build_ladders
from funnelworks.sources.sizing import estimate_partition_count


def compute_stage_conversion(
    snapshot: DataFrame, stages: DataFrame, funnel_id: int
) -> DataFrame:
    """Count distinct leads per week, funnel type and stage, with the conversion rate from the previous stage."""
    funnel_stages = build_ladders(
        stages, "funnel_id", "status_id", "status_name", "position"
    ).filter(col("funnel_id") == funnel_id)
    stages_array = funnel_stages.agg(
        expr(
            "collect_list(struct(status_id, status_name, position AS ladder_position))"
        )
    ).scalar()
    previous_stage_leads = lag("n_leads").over(
        Window.partitionBy("dt", "type_funnel").orderBy("ladder_position")
    )
    return (
        snapshot.groupBy("dt", "type_funnel", "voronka")
        .agg(*named_exprs(n="count(DISTINCT lead_id)"))
        .groupBy("dt", "type_funnel")
        .agg(
            *named_exprs(
                leads_at="map_from_entries(collect_list(struct(voronka, n)) FILTER (WHERE voronka IS NOT NULL))"
            )
        )
        .withColumn("rungs", stages_array)
        .select("dt", "type_funnel", "leads_at", inline("rungs"))
        .withColumn(
            "n_leads",
            coalesce(try_element_at("leads_at", parse_bigint("status_id")), lit(0)),
        )
        .withColumn(
            "step_conversion",
            when(~is_lost(), try_divide("n_leads", previous_stage_leads)),
        )
        .drop("leads_at")
    )


def compute_dashboard_totals(snapshot: DataFrame) -> DataFrame:
    """Count rows and distinct leads over a cube of month, funnel type and stage, labelling rolled-up dimensions 'all'.

    If the input has an `n_rows` column, it gives the number of snapshot rows that each input row represents.
    """
    dimensions = ["report_month", "type_funnel", "stage"]
    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    grouping_keys = [
        struct(*(expr(f"IF({d in subset}, {d}, NULL) AS {d}") for d in dimensions))
        for subset in grouping_sets
    ]
    row_count_sql = "sum(n_rows)" if "n_rows" in snapshot.columns else "count(*)"
    return (
        snapshot.filter("voronka IS NOT NULL")
        .groupBy(
            "lead_id",
            "type_funnel",
            *named_exprs(report_month="trunc(dt, 'month')", stage="voronka"),
        )
        .agg(*named_exprs(n_rows=row_count_sql))
        # Partition by lead so the 8x expansion of each lead's few rows is aggregated locally, without a shuffle.
        # An explicit partition count stops AQE from coalescing partitions that are only small before the expansion.
        .repartition(estimate_partition_count(snapshot), "lead_id")
        .select(
            "lead_id",
            "n_rows",
            *named_exprs(voronka="stage"),
            inline(array(*grouping_keys)),
        )
        .groupBy("lead_id", *dimensions)
        .agg(
            *named_exprs(
                n_rows="sum(n_rows)",
                won=f"bool_or(voronka = {WON})",
                lost=f"bool_or(voronka = {LOST})",
            )
        )
        .groupBy(*dimensions)
        .agg(
            *named_exprs(
                n_rows="sum(n_rows)",
                n_leads="count(lead_id)",
                n_won="count(lead_id) FILTER (WHERE won)",
                n_lost="count(lead_id) FILTER (WHERE lost)",
            )
        )
        .withColumns(
            {
                "report_month": date_format("report_month", "yyyy-MM"),
                "stage": col("stage").cast("string"),
            }
        )
        .fillna("all", dimensions)
    )
