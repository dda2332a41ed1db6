"""Reports on the paths that leads take through a funnel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, count, expr

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.statuses import is_lost
from funnelworks.functions.times import hour_start
from funnelworks.operators.joins import broadcast_if_small
from funnelworks.operators.ladders import STAGE_KEY, build_ladders, join_ladder
from funnelworks.operators.rankings import rank_top_items


def find_top_paths(changes: DataFrame, stages: DataFrame, top_n: int) -> DataFrame:
    """Return the most common paths per funnel. A path lists a lead's stages in order of first visit."""
    paths = (
        join_ladder(changes, stages, "funnel_id", "position")
        .groupBy("id", "funnel_id", "position", "status_id")
        .agg(*named_exprs(first_at="min(updated_at_dt)"))
        .groupBy("id", "funnel_id")
        .agg(
            *named_exprs(
                path="array_join(sort_array(collect_list(struct(first_at, position, status_id))).status_id, '>')"
            )
        )
    )
    ranking = rank_top_items(paths, ["funnel_id"], "path", count("*"), top_n)
    return ranking.withColumnsRenamed({"rank": "path_rank", "n": "n_leads"})


def compute_funnel_depth(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """Count leads that reached or passed each funnel step, visited it, and visited every step up to it in order.

    The lost stage is excluded. Ordered depth is computed by scanning a lead's visits and advancing whenever the next
    expected step appears. To avoid collecting a lead's full history, each hour is first reduced to a small map from
    the step expected at its start to the depth reached by its end. The hourly maps are then applied in order.
    """
    steps = (
        build_ladders(stages, *STAGE_KEY, "funnel_id", "position")
        .filter(~is_lost())
        .select(
            *STAGE_KEY,
            "funnel_id",
            *named_exprs(
                step_no="row_number() OVER (PARTITION BY funnel_id ORDER BY position)"
            ),
        )
    )
    hourly_depth_sql = "awaited -> aggregate(visits, awaited - 1, (depth, step) -> IF(step = depth + 1, step, depth))"
    hourly_depths = (
        changes.join(broadcast_if_small(steps), STAGE_KEY)
        .groupBy("id", "funnel_id", hour_start("updated_at_dt").alias("hour"))
        .agg(
            *named_exprs(
                visits="sort_array(collect_set(struct(updated_at_dt, step_no))).step_no"
            )
        )
        .withColumn("steps", array_distinct("visits"))
        .withColumn("depths", expr(f"transform(steps, {hourly_depth_sql})"))
    )
    merge_depth_sql = "(depth, hour) -> coalesce(try_element_at(map_from_arrays(hour.steps, hour.depths), depth + 1), depth)"
    step_counts = (
        hourly_depths.groupBy("id", "funnel_id")
        .agg(
            *named_exprs(hours="sort_array(collect_list(struct(hour, steps, depths)))")
        )
        .select(
            "funnel_id",
            *named_exprs(
                visited="flatten(hours.steps)",
                depth=f"aggregate(hours, 0, {merge_depth_sql})",
            ),
        )
        .withColumn("step_no", expr("explode(sequence(1, array_max(visited)))"))
        .groupBy("funnel_id", "step_no")
        .agg(
            *named_exprs(
                n_credited="count(*)",
                n_visited="count_if(array_contains(visited, step_no))",
                n_in_order="count_if(step_no <= depth)",
            )
        )
    )
    return (
        steps.drop("pipeline_id")
        .join(step_counts, ["funnel_id", "step_no"], "left")
        .fillna(0)
    )
