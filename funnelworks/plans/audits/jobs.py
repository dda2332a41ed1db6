"""Audit jobs that run on a source folder."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.plans.audits import (
    consistency,
    deliveries,
    field_checks,
    sampling,
    snapshot_checks,
)
from funnelworks.plans.snapshot.movements import MAIN_FUNNEL_ID
from funnelworks.sources.crm import LOG_TABLES, Crm, read_table, read_tables


def snapshot_double_counts(
    spark: SparkSession, source: str, *, funnel_id: int = MAIN_FUNNEL_ID
) -> DataFrame:
    """Trace inflated snapshot totals back to the leads that cause them.

    One row per week, funnel type, stage and lead that has multiple snapshot rows.
    """
    return snapshot_checks.find_double_counts(Crm.read(spark, source), funnel_id)


def late_row_restatement(
    spark: SparkSession, source: str, *, funnel_id: int = MAIN_FUNNEL_ID
) -> DataFrame:
    """Measure how late-arriving rows change each week's funnel from its Monday morning figures.

    One row per week, funnel type and stage, with the number of leads that late rows add and remove.
    """
    return snapshot_checks.compute_restatement(Crm.read(spark, source), funnel_id)


def tag_rule_impact(
    spark: SparkSession, source: str, *, funnel_id: int = MAIN_FUNNEL_ID
) -> DataFrame:
    """Measure how excluding website leads affects funnel counts, under the current rule and a stricter one.

    One row per week, funnel type and stage, with its lead count under each of the three tag rules.
    """
    return snapshot_checks.count_leads_by_tag_rule(Crm.read(spark, source), funnel_id)


def card_lookup_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find leads whose card lookup will leave their snapshot rows blank or duplicate them.

    One row per logged lead and funnel with no card, multiple cards or a card in another funnel.
    """
    return snapshot_checks.find_card_problems(
        *read_tables(spark, source, *LOG_TABLES, "lead_cards")
    )


def unknown_status_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report log rows that match no ladder stage.

    One row per log, funnel and status, with the reason it isn't on the ladder.
    """
    return consistency.summarize_off_ladder_rows(
        *read_tables(spark, source, *LOG_TABLES, "funnel_stages")
    )


def log_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the change and transition logs to find events missing from either.

    One row per lead, second and status that only one log records as a stage change.
    """
    return consistency.find_unmatched_events(*read_tables(spark, source, *LOG_TABLES))


def transition_chain_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Detect gaps in the transition log from moves that don't start where the previous one ended.

    One row per such move, with the previous timestamp and statuses.
    """
    return consistency.find_chain_breaks(
        read_table(spark, source, "status_transitions")
    )


def capture_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile ingestion latency to show how long a day's log rows take to arrive in full.

    One row per log and date, with row and distinct event counts and exact delay percentiles.
    """
    return deliveries.profile_arrival_delays(*read_tables(spark, source, *LOG_TABLES))


def week_run_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Show which weeks the scheduler never processed, or last processed before all their rows had arrived.

    One row per logged week; a nonzero `n_rows_missed` means the week needs a rerun.
    """
    return deliveries.compute_run_coverage(
        *read_tables(spark, source, *LOG_TABLES, "job_runs")
    )


def approx_noisy_leads(
    spark: SparkSession, source: str, *, min_percent: float = 1.0
) -> DataFrame:
    """Detect integrations that repeatedly save the same lead.

    One row per week and lead with at least `min_percent` of that week's changes.
    """
    return deliveries.find_noisy_leads(
        read_table(spark, source, "lead_changes"), min_percent
    )


def refusal_reason_audit(spark: SparkSession, source: str) -> DataFrame:
    """Validate the snapshot's refusal reason extraction against the parsed custom field.

    One row per week and verdict, with its share of the week's losses.
    """
    return field_checks.audit_reason_extraction(
        read_table(spark, source, "status_transitions")
    )


def custom_field_edits(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct the edit history of custom fields, which the CRM only logs as full payloads.

    One row per lead, second and field whose value was set, changed or cleared.
    """
    return field_checks.find_field_edits(read_table(spark, source, "lead_changes"))


def lead_trace_sample(
    spark: SparkSession, source: str, *, per_stratum: int = 5
) -> DataFrame:
    """Sample the leads behind each report figure for spot checks in the CRM.

    Up to `per_stratum` rows per week, funnel and stage entered. The sample is deterministic.
    """
    return sampling.draw_stratified_sample(
        read_table(spark, source, "status_transitions"), per_stratum
    )
