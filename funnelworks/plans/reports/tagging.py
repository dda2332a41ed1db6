"""Reports on lead card tags: outcomes per tag and frequent tag sets."""

import json
import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit, sort_array, when

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.statuses import is_lost, is_won
from funnelworks.operators.tags import explode_card_tags
from funnelworks.sources.folders import materialise


def count_outcomes_by_tag(cards: DataFrame, changes: DataFrame) -> DataFrame:
    """Count each tag's leads by their outcome at their latest timestamp. Ties resolve to lost, then won, then open."""
    updated_at = col("updated_at_dt")
    latest_outcomes = changes.groupBy("id").agg(
        F.max(when(is_lost(), updated_at)).eqNullSafe(F.max(updated_at)).alias("lost"),
        F.max(when(is_won(), updated_at)).eqNullSafe(F.max(updated_at)).alias("won"),
    )
    return (
        explode_card_tags(cards)
        .distinct()
        .withColumn("id", col("id").cast("string"))
        .join(latest_outcomes, "id", "left")
        .groupBy("tag")
        .agg(
            *named_exprs(
                n_leads="count(*)",
                n_won="count_if(won AND NOT lost)",
                n_lost="count_if(lost)",
                n_open="count_if(NOT won AND NOT lost)",
                n_unseen="count_if(lost IS NULL)",
            )
        )
        .withColumn("win_rate", expr("try_divide(n_won, n_won + n_lost)"))
    )


def find_frequent_tag_sets(
    cards: DataFrame, min_percent: float, min_leads: int
) -> DataFrame:
    """Return the tag sets found on at least `min_percent` of all leads and `min_leads` leads, with support and lift.

    Infrequent tags are dropped before each lead's tags are collected. This bounds the array size: the number of
    frequent tags is at most 100 / `min_percent` times the average number of tags per lead.
    """
    total_leads = cards.select("id").distinct().count()
    threshold = max(math.ceil(total_leads * min_percent / 100), min_leads, 1)
    tags = explode_card_tags(cards)
    tag_counts = dict(
        tags.groupBy("tag")
        .agg(*named_exprs(n="count(DISTINCT id)"))
        .filter(col("n") >= threshold)
        .collect()
    )
    frequent_tags = tags.filter(col("tag").isin(list(tag_counts)))
    baskets = materialise(
        frequent_tags.groupBy("id")
        .agg(*named_exprs(items="collect_set(tag)"))
        .drop("id")
    )
    # minSupport is a fraction of the baskets. Subtract 0.5 so that floating-point error can't raise the threshold.
    fp_growth = FPGrowth(minSupport=(threshold - 0.5) / max(baskets.count(), threshold))
    itemsets = fp_growth.fit(baskets).freqItemsets
    supports = from_json(
        lit(json.dumps({tag: n / total_leads for tag, n in tag_counts.items()})),
        "map<string, double>",
    )
    return itemsets.withColumns(
        {
            "items": sort_array("items"),
            "support": col("freq") / total_leads,
            "supports": supports,
        }
    ).selectExpr(
        "array_join(items, ',') AS tag_set",
        "size(items) AS n_tags",
        "freq AS n_leads",
        "support",
        "aggregate(items, support, (lift, tag) -> lift / supports[tag]) AS lift",
    )
