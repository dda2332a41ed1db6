"""Parse the comma-separated tags on lead cards."""

from pyspark.sql import DataFrame


def explode_card_tags(cards: DataFrame) -> DataFrame:
    """Return one (`id`, `tag`) row per non-empty tag on each card, lowercased and trimmed."""
    return (
        cards.selectExpr("id", "explode(split(lower(tags), ',')) AS tag")
        .selectExpr("id", "trim(tag) AS tag")
        .filter("tag <> ''")
    )
