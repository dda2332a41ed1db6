"""Reports on lead outcomes by cohort, age and acquisition channel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lag, least, product, try_divide

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.custom_fields import (
    CHANNEL_FIELD_ID,
    compact_fields,
    field_value,
)
from funnelworks.functions.statuses import first_time_where, is_lost, is_won
from funnelworks.functions.times import (
    DAY_SECONDS,
    epoch_seconds,
    seconds_between,
    week_start,
)
from funnelworks.operators.calendars import latest_change_time


def compute_cohort_outcomes(changes: DataFrame) -> DataFrame:
    """Compute cumulative won and lost lead counts per creation week and age in weeks, up to the end of the log."""
    week_columns = {
        "cohort": "created_at",
        "won_week": "won_at",
        "lost_week": "lost_at",
    }
    return (
        _get_lead_lifecycles(changes)
        .groupBy(
            *[
                week_start(time_column).alias(name)
                for name, time_column in week_columns.items()
            ]
        )
        .agg(*named_exprs(n="count(*)"))
        .withColumn("last_week", week_start(latest_change_time(changes)))
        .filter("cohort <= last_week")
        .withColumn(
            "week", expr("explode(sequence(cohort, last_week, INTERVAL 7 DAYS))")
        )
        .groupBy(
            "cohort",
            *named_exprs(age_weeks="CAST(datediff(week, cohort) DIV 7 AS int)"),
        )
        .agg(
            *named_exprs(
                cohort_size="sum(n)",
                n_won="sum(IF(won_week <= week, n, 0))",
                n_lost="sum(IF(lost_week <= week, n, 0))",
            )
        )
        .withColumn("win_rate", expr("n_won / cohort_size"))
    )


def compute_survival_curve(changes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve by lead age in days, with the cumulative incidence of wins and losses.

    Leads that have not closed are censored at the end of the log. A loss takes precedence over a win in the same
    second.
    """
    age_window = Window.orderBy("age_days")
    return (
        _get_lead_lifecycles(changes)
        .withColumn("closed_at", least("won_at", "lost_at"))
        .withColumn(
            "seconds",
            seconds_between(
                "created_at", coalesce("closed_at", latest_change_time(changes))
            ),
        )
        .filter("seconds >= 0")
        .groupBy(*named_exprs(age_days=f"CAST(seconds DIV {DAY_SECONDS} AS int)"))
        .agg(
            *named_exprs(
                n="count(*)",
                n_closed="count(closed_at)",
                n_lost="count_if(lost_at = closed_at)",
            )
        )
        # The unpartitioned windows below process only one row per day of age.
        .select("*", *named_exprs(n_at_risk="sum(n) OVER (ORDER BY age_days DESC)"))
        .select("*", *named_exprs(n_won="n_closed - n_lost", n_censored="n - n_closed"))
        .withColumn(
            "still_open", product(expr("1 - n_closed / n_at_risk")).over(age_window)
        )
        .withColumn("open_before", lag("still_open", default=1.0).over(age_window))
        .withColumn(
            "won_by_then",
            F.sum(expr("n_won / n_at_risk * open_before")).over(age_window),
        )
        .withColumn(
            "lost_by_then",
            F.sum(expr("n_lost / n_at_risk * open_before")).over(age_window),
        )
        .select(
            "age_days",
            "n_at_risk",
            "n_won",
            "n_lost",
            "n_censored",
            "still_open",
            "won_by_then",
            "lost_by_then",
        )
    )


def compute_channel_attribution(changes: DataFrame) -> DataFrame:
    """Count leads and wins by first-touch channel, and wins by last-touch channel as of the first win.

    Ties within a second resolve to the greatest channel value. Leads with no channel are attributed to ''.
    """
    touches = (
        changes.withColumn("fields", compact_fields())
        .select(
            "id",
            "updated_at_dt",
            field_value("fields", CHANNEL_FIELD_ID).alias("channel"),
            is_won().alias("won"),
        )
        .distinct()
        .withColumns(
            {
                "second": epoch_seconds("updated_at_dt"),
                "week": week_start("updated_at_dt"),
            }
        )
        .select(
            "id",
            "week",
            *named_exprs(
                begins_at="updated_at_dt",
                won_at="IF(won, updated_at_dt, NULL)",
                first_touch="IF(channel <> '', struct(-second AS precedence, channel), NULL)",
                last_touch="IF(channel <> '', struct(second AS precedence, channel), NULL)",
            ),
        )
    )
    leads = _merge_touches(_merge_touches(touches, "id", "week"), "id")
    return (
        leads.selectExpr(
            "won_at",
            "stack(2, first_touch.channel, true, last_touch.channel, false) AS (channel, first)",
        )
        .filter("first OR won_at IS NOT NULL")
        .fillna("", "channel")
        .groupBy("channel")
        .agg(
            *named_exprs(
                n_leads="count_if(first)",
                won_first_touch="count(won_at) FILTER (WHERE first)",
                won_last_touch="count_if(NOT first)",
            )
        )
        .withColumn("win_rate", try_divide("won_first_touch", "n_leads"))
    )


def _merge_touches(touches: DataFrame, *keys: str) -> DataFrame:
    """Roll up touches by `keys`. Aggregating from seconds to weeks to all time keeps group sizes bounded."""
    return (
        touches.withColumn(
            "first_won_at", F.min("won_at").over(Window.partitionBy(*keys))
        )
        .groupBy(*keys)
        .agg(
            *named_exprs(
                begins_at="min(begins_at)",
                won_at="min(won_at)",
                first_touch="max(first_touch)",
                last_touch="max(last_touch) FILTER (WHERE first_won_at IS NULL OR begins_at <= first_won_at)",
            )
        )
    )


def _get_lead_lifecycles(changes: DataFrame) -> DataFrame:
    """Return the timestamps of each lead's creation, first win and first loss."""
    return changes.groupBy("id").agg(
        F.min("created_at_dt").alias("created_at"),
        first_time_where(is_won()).alias("won_at"),
        first_time_where(is_lost()).alias("lost_at"),
    )
