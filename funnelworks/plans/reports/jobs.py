"""Report jobs that read their input tables from a source folder."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.plans.reports import (
    conversion,
    durations,
    flow,
    losses,
    outcomes,
    routes,
    stock,
    tagging,
)
from funnelworks.plans.snapshot.movements import MAIN_FUNNEL_ID, SnapshotScope
from funnelworks.plans.snapshot.rows import snapshot_tally
from funnelworks.sources.crm import Crm, read_table, read_tables


def weekly_stage_conversion(
    spark: SparkSession, source: str, *, funnel_id: int = MAIN_FUNNEL_ID
) -> DataFrame:
    """Report how many leads reach each funnel stage and the conversion rate from the previous stage.

    One row per week, funnel type and stage, including stages with no leads.
    """
    crm = Crm.read(spark, source)
    return conversion.compute_stage_conversion(
        snapshot_tally(crm, SnapshotScope(funnel_id), with_texts=False),
        crm.stages,
        funnel_id,
    )


def snapshot_rollup(
    spark: SparkSession, source: str, *, funnel_id: int = MAIN_FUNNEL_ID
) -> DataFrame:
    """Precompute dashboard totals, since distinct lead counts are not additive.

    One row per combination of month, funnel type and stage, each of which may be 'all'.
    """
    return conversion.compute_dashboard_totals(
        snapshot_tally(Crm.read(spark, source), SnapshotScope(funnel_id))
    )


def refusal_reason_ranking(
    spark: SparkSession, source: str, *, funnel_id: int = MAIN_FUNNEL_ID, top: int = 5
) -> DataFrame:
    """Rank the most frequent refusal reasons among lost leads.

    Returns the `top` reasons for the snapshot's losses per week and funnel type.
    """
    return losses.rank_refusal_reasons(
        snapshot_tally(Crm.read(spark, source), SnapshotScope(funnel_id, is_loss=True)),
        top,
    )


def loss_stage_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Break down each funnel's losses by stage and reason.

    One row per funnel, stage before the loss and stated reason.
    """
    return losses.count_losses_by_stage(
        *read_tables(spark, source, "status_transitions", "funnel_stages")
    )


def stage_entry_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report the weekly trend in leads entering each stage.

    One row per stage and week, with the week-over-week change and a four-week moving average.
    """
    return flow.compute_entry_trend(
        *read_tables(spark, source, "status_transitions", "funnel_stages")
    )


def stage_transition_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Report how often leads move from each stage to each other stage.

    One row per funnel and stage pair with at least one transition.
    """
    return flow.build_transition_matrix(
        *read_tables(spark, source, "status_transitions", "funnel_stages")
    )


def weekly_move_kinds(spark: SparkSession, source: str) -> DataFrame:
    """Count stage transitions by kind, such as single steps, skips, backward moves and reopenings.

    One row per week, funnel and move kind.
    """
    return flow.count_moves_by_kind(
        *read_tables(spark, source, "status_transitions", "funnel_stages")
    )


def funnel_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Report lead transfers between funnels and the wins that follow them.

    One row per week and funnel pair, with the number of leads later won in the destination funnel.
    """
    return flow.count_funnel_transfers(
        *read_tables(spark, source, "lead_changes", "funnel_stages")
    )


def stage_dwell_times(spark: SparkSession, source: str) -> DataFrame:
    """Report how long leads spend in each stage.

    One row per stage, with the exact mean, median and 90th percentile duration of its finished stays.
    """
    return durations.compute_dwell_times(
        *read_tables(spark, source, "lead_changes", "funnel_stages")
    )


def stalled_leads(spark: SparkSession, source: str, *, days: int = 14) -> DataFrame:
    """List stalled open leads for sales follow-up.

    One row per lead that entered its current stage more than `days` before the end of the log.
    """
    return durations.find_stalled_leads(
        *read_tables(spark, source, "lead_changes", "funnel_stages", "lead_cards"), days
    )


def reopened_leads(spark: SparkSession, source: str) -> DataFrame:
    """Report the outcomes of lost leads that were reopened.

    One row per reopening, with the time spent in the lost status and the next outcome.
    """
    return durations.find_reopenings(
        *read_tables(spark, source, "lead_changes", "funnel_stages")
    )


def approx_stage_age_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper quantiles of lead age on entry to each stage.

    One row per funnel and status. The quantiles come from a sketch; the count and range are exact.
    """
    return durations.summarize_entry_ages(
        read_table(spark, source, "status_transitions")
    )


def daily_stage_stock(spark: SparkSession, source: str) -> DataFrame:
    """Report the daily number of leads in each stage.

    One row per stage and date, with the lead count at midnight and the day's inflow and outflow.
    """
    return stock.compute_daily_stock(
        *read_tables(spark, source, "lead_changes", "funnel_stages")
    )


def known_stock_at_runs(spark: SparkSession, source: str) -> DataFrame:
    """Measure how late-arriving data affected the stage counts seen by each scheduled run.

    One row per run and stage, with lead counts from the full log and from the rows that had arrived by that run.
    """
    return stock.compute_stock_at_runs(
        *read_tables(spark, source, "lead_changes", "funnel_stages", "job_runs")
    )


def approx_active_leads(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of active leads over one-day, one-week and four-week windows.

    One row per funnel and date. The lead counts come from sketches, with a typical error below 1 percent.
    """
    return stock.estimate_active_leads(read_table(spark, source, "lead_changes"))


def cohort_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Compare the outcomes of weekly lead cohorts at the same age.

    One row per creation week and age in weeks, with cumulative counts of won and lost leads.
    """
    return outcomes.compute_cohort_outcomes(read_table(spark, source, "lead_changes"))


def lead_survival_curve(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how quickly leads close, treating leads that are still open as right-censored.

    One row per age in days, with the shares still open and won.
    """
    return outcomes.compute_survival_curve(read_table(spark, source, "lead_changes"))


def channel_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute won leads to marketing channels.

    One row per channel, with its first-touch and last-touch wins.
    """
    return outcomes.compute_channel_attribution(
        read_table(spark, source, "lead_changes")
    )


def top_lead_paths(spark: SparkSession, source: str, *, top: int = 20) -> DataFrame:
    """Report the most common lead paths, which may differ from the configured stage order.

    Returns the `top` stage sequences per funnel.
    """
    return routes.find_top_paths(
        *read_tables(spark, source, "lead_changes", "funnel_stages"), top
    )


def ordered_funnel_depth(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much of the credited funnel progress comes from skipped stages.

    One row per funnel and step, counting leads that are credited with it, visited it, and reached it in strict order.
    """
    return routes.compute_funnel_depth(
        *read_tables(spark, source, "lead_changes", "funnel_stages")
    )


def tag_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Report lead outcomes by tag.

    One row per tag, with lead counts by current outcome and the win rate.
    """
    return tagging.count_outcomes_by_tag(
        *read_tables(spark, source, "lead_cards", "lead_changes")
    )


def frequent_tag_sets(
    spark: SparkSession, source: str, *, min_percent: float = 0.5, min_leads: int = 5
) -> DataFrame:
    """Find frequently co-occurring tags, as a starting point for segments and exclusion rules.

    One row per tag set that meets the minimum support, with its support and lift.
    """
    return tagging.find_frequent_tag_sets(
        read_table(spark, source, "lead_cards"), min_percent, min_leads
    )
