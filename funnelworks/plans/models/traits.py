"""Feature encoding for the lead models.

Each lead is represented as an array of feature tokens such as `channel=Search`. Tokens are hashed into a fixed-size
vector, so there is no vocabulary to fit or store, and missing or unseen values contribute nothing.
"""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql.functions import expr

from funnelworks.functions.custom_fields import (
    CHANNEL_FIELD_ID,
    STAFF_SIZE_FIELD_ID,
    field_value,
)


def build_feature_hasher(n_features: int) -> HashingTF:
    """Build the transformer that hashes the `traits` column into a binary `features` vector."""
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=n_features, binary=True
    )


def profile_fields(fields_column: str) -> dict[str, Column]:
    """Extract the customer profile fields, keyed by name, from a column of compacted custom fields."""
    return {
        "channel": field_value(fields_column, CHANNEL_FIELD_ID),
        "staff_size": field_value(fields_column, STAFF_SIZE_FIELD_ID),
    }


def categorical_features(*columns: str) -> Column:
    """Return an array with one `column=value` token per non-null column."""
    tokens_sql = ", ".join(f"concat('{column}=', {column})" for column in columns)
    return expr(f"array_compact(array({tokens_sql}))")


def ordinal_features(column: str) -> Column:
    """Encode a small integer as one token per level from 0 to its value, so nearby values share most tokens."""
    levels_sql = (
        f"transform(sequence(0, {column}), level -> concat('{column}>=', level))"
    )
    return expr(f"IF({column} >= 0, {levels_sql}, array())")
