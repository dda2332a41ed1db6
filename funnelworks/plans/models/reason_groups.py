"""Map free-text refusal reasons to the account's standard reasons.

A reason is an exact match, a typo (within a small edit distance of a standard reason) or a paraphrase. Paraphrases
are matched by character n-grams, which vote for the standard reasons whose names and labelled examples contain them,
or for "no match". Votes are then weighted by how well the leads' features (stage before the loss, channel and staff
size) fit each standard reason. Feature scores are averaged, so adding more similar leads does not change the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    explode,
    expr,
    lit,
    when,
)

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.custom_fields import (
    REFUSAL_REASON_FIELD_ID,
    compact_fields,
    stated_reason,
)
from funnelworks.functions.statuses import is_lost
from funnelworks.functions.text import normalize_label
from funnelworks.operators.joins import broadcast_if_small
from funnelworks.plans.models.traits import categorical_features, profile_fields
from funnelworks.sources.folders import materialise

# Typo matching allows one edit per this many characters of the standard reason.
_CHARACTERS_PER_TYPO = 5

# Smoothing weight of the overall feature distribution, so that no single feature can rule out a reason.
_AVERAGE_SHARE = 0.2

# Vote weight given to "no match" for an out-of-vocabulary n-gram.
_UNKNOWN_VOTE = 0.15

# Sentinel standard reason meaning "no match".
_EMPTY_STRING_SQL = "''"

# Distinct character 4-grams within each word, including its leading and trailing spaces.
_NGRAMS_SQL = r"""array_distinct(regexp_extract_all(
    ' ' || regexp_replace(reason, r'\P{L}+', ' ') || ' ', r'(?=(.\p{L}\p{L}.))'))"""


def group_reasons(
    logs: DataFrame,
    standard_reasons: DataFrame,
    examples: DataFrame,
    min_confidence: float,
) -> DataFrame:
    """Return each distinct normalized `reason` with its `n_leads`, `standard_reason`, `method` and `confidence`.

    Any entry in `standard_reasons` can be matched, however rare. A paraphrase whose best candidate has a vote share
    below `min_confidence` is marked 'unmatched' and gets a null standard reason.
    """
    lead_counts = materialise(_count_leads_by_reason_and_feature(logs)).filter(
        "reason <> ''"
    )
    reasons = lead_counts.filter("trait IS NULL").select("reason", "n_leads")
    standards = standard_reasons.select(
        "reason_id", normalize_label("reason_name").alias("standard")
    )
    # The text alone indicates whether any standard reason applies; lead features help decide which one.
    share_sql = "sum(IF(odds IS NULL, 0, votes)) / sum(votes) * try_divide(max(odds), sum(odds))"
    best_matches = (
        _compute_ngram_votes(reasons, standards, examples)
        .join(
            _score_feature_likelihood(lead_counts, standards),
            ["reason", "standard"],
            "left",
        )
        .selectExpr(
            "*",
            f"CASE WHEN standard <> {_EMPTY_STRING_SQL} THEN round(votes * exp(coalesce(fit, 0)), 9) END AS odds",
        )
        .groupBy("reason")
        .agg(
            *named_exprs(
                likeliest="max(struct(odds, standard)).standard", share=share_sql
            )
        )
    )
    method_sql = f"""
        CASE WHEN nearest.edits = 0 THEN 'standard'
             WHEN nearest.edits > 0 THEN 'spelling'
             WHEN share >= {min_confidence} THEN 'wording'
             ELSE 'unmatched' END
    """
    confidence_sql = "coalesce(1 - nearest.edits / length(nearest.standard), share, 0)"
    return (
        _with_nearest_spelling(reasons, standards)
        .join(best_matches, "reason", "left")
        .withColumn("method", expr(method_sql))
        .withColumn(
            "standard_reason",
            expr("IF(method = 'wording', likeliest, nearest.standard)"),
        )
        .select(
            "reason",
            "n_leads",
            "standard_reason",
            "method",
            *named_exprs(confidence=f"round({confidence_sql}, 4)"),
        )
    )


def _count_leads_by_reason_and_feature(logs: DataFrame) -> DataFrame:
    """Count leads per `reason` and feature (`trait`). The row with a null `trait` holds the reason's total."""
    features = array_append(
        categorical_features("lost_from", "channel", "staff_size"),
        lit(None).cast("string"),
    )
    return (
        logs.filter(col("custom_fields").contains(str(REFUSAL_REASON_FIELD_ID)))
        .withColumns(
            {
                "fields": compact_fields(),
                "lost_from": when(is_lost(), col("old_status_id")),
            }
        )
        .withColumns({"reason": stated_reason("fields"), **profile_fields("fields")})
        .groupBy("id", "reason")
        .agg(
            *named_exprs(
                lost_from="max(lost_from)",
                channel="max(channel)",
                staff_size="max(staff_size)",
            )
        )
        .select("reason", explode(features).alias("trait"))
        .groupBy("reason", "trait")
        .agg(*named_exprs(n_leads="count(*)"))
    )


def _with_nearest_spelling(reasons: DataFrame, standards: DataFrame) -> DataFrame:
    """Add a `nearest` struct with the closest `standard` reason within the typo threshold, if any, and its `edits`."""
    max_edits_sql = f"length(standard) DIV {_CHARACTERS_PER_TYPO}"
    is_typo_sql = f"abs(length(reason) - length(standard)) <= {max_edits_sql} AND levenshtein(reason, standard) <= {max_edits_sql}"
    candidate_sql = (
        "named_struct('edits', levenshtein(reason, standard), 'standard', standard)"
    )
    nearest_sql = f"array_min(transform(filter(standards, standard -> {is_typo_sql}), standard -> {candidate_sql}))"
    standard_labels = standards.agg(collect_set("standard")).scalar()
    return reasons.withColumn("standards", standard_labels).select(
        *reasons.columns, *named_exprs(nearest=nearest_sql)
    )


def _compute_ngram_votes(
    reasons: DataFrame, standards: DataFrame, examples: DataFrame
) -> DataFrame:
    """Sum the n-gram `votes` for each pair of free-text reason and `standard` reason.

    An n-gram's vote is the standard reason's squared share of the examples containing it, so n-grams common to all
    reasons carry little weight.
    """
    labelled_examples = examples.join(
        broadcast_if_small(standards), "reason_id", "left"
    )
    ngram_weights = (
        labelled_examples.select(
            normalize_label("wording").alias("reason"),
            *named_exprs(standard=f"coalesce(standard, {_EMPTY_STRING_SQL})"),
        )
        .union(standards.select("standard", "standard"))
        .distinct()
        .selectExpr("standard", f"explode({_NGRAMS_SQL}) AS gram")
        .groupBy("gram", "standard")
        .agg(*named_exprs(n="count(*)"))
        .selectExpr(
            "gram",
            "standard",
            "power(n / (sum(n) OVER (PARTITION BY gram) + 0.5D), 2) AS vote",
        )
    )
    return (
        reasons.selectExpr("reason", f"explode({_NGRAMS_SQL}) AS gram")
        .join(broadcast_if_small(materialise(ngram_weights)), "gram", "left")
        .groupBy(
            "reason", *named_exprs(standard=f"coalesce(standard, {_EMPTY_STRING_SQL})")
        )
        .agg(*named_exprs(votes=f"sum(coalesce(vote, {_UNKNOWN_VOTE}))"))
    )


def _score_feature_likelihood(
    lead_counts: DataFrame, standards: DataFrame
) -> DataFrame:
    """Compute the mean log lift of each free-text reason's lead features under each standard reason.

    Lift is relative to all leads with a standard reason. Features never seen on those leads are ignored.
    """
    feature_counts = lead_counts.dropna(subset="trait")
    standard_counts = lead_counts.join(
        broadcast_if_small(standards), expr("reason = standard"), "left_semi"
    )
    totals = standard_counts.filter("trait IS NULL")
    totals_array = totals.agg(
        expr("collect_list(struct(reason AS standard, n_leads AS standard_leads))")
    ).scalar()
    lift_sql = "coalesce(n_with_trait, 0) / standard_leads / (trait_leads / all_leads)"
    lifts = (
        standard_counts.dropna(subset="trait")
        .groupBy("trait")
        .agg(*named_exprs(trait_leads="sum(n_leads)"))
        .withColumns(
            {
                "standards": totals_array,
                "all_leads": totals.agg(F.sum("n_leads")).scalar(),
            }
        )
        .selectExpr("trait", "trait_leads", "all_leads", "inline(standards)")
        .join(
            feature_counts.toDF("standard", "trait", "n_with_trait"),
            ["standard", "trait"],
            "left",
        )
        .select(
            "trait",
            "standard",
            *named_exprs(
                log_lift=f"ln({_AVERAGE_SHARE} + {1 - _AVERAGE_SHARE} * {lift_sql})"
            ),
        )
    )
    mean_log_lift_sql = "sum(n_leads * log_lift) / sum(n_leads)"
    return (
        feature_counts.join(lifts, "trait")
        .groupBy("reason", "standard")
        .agg(*named_exprs(fit=mean_log_lift_sql))
    )
