"""Comma-separated lead tags, and the rule that excludes website leads from the funnel."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from funnelworks.functions.columns import ColumnOrName, as_column

# Tags applied to website leads: "landing page" and "request from the site".
WEBSITE_TAGS = ("Лендинг", "Заявка с сайта")


class TagRule(IntEnum):
    """Rule for excluding a lead from the funnel. The value is the minimum number of matching website tags."""

    EITHER = 1
    BOTH = len(WEBSITE_TAGS)
    NEVER = len(WEBSITE_TAGS) + 1


def website_tag_count(tags: ColumnOrName = "tags") -> Column:
    """Count the website tags that occur in `tags` as case-sensitive substrings; return 0 for null."""
    text = coalesce(as_column(tags), lit(""))
    return sum(text.contains(tag).cast("int") for tag in WEBSITE_TAGS)
