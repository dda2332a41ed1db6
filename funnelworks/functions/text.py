"""Expressions for parsing numbers and normalizing labels in string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim, when

from funnelworks.functions.columns import ColumnOrName, as_column

# Eighteen digits always fit in a bigint. `\z` is used because `$` would allow a trailing newline.
_NUMERIC_PATTERN = r"^[0-9]{1,18}\z"


def parse_bigint(text: ColumnOrName) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint. Any other input, including signs or spaces, returns null."""
    text = as_column(text)
    return when(text.rlike(_NUMERIC_PATTERN), text.try_cast("bigint"))


def normalize_label(text: ColumnOrName) -> Column:
    """Normalize a user-entered label for comparison by trimming spaces and applying Unicode lowercasing."""
    return lower(trim(text))
