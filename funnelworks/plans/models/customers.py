"""Identity resolution: group the leads that belong to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    lit,
    nullif,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.custom_fields import (
    EMAIL_FIELD_ID,
    PHONES_FIELD_ID,
    compact_fields,
    parse_field_entries,
    filter_fields,
)
from funnelworks.functions.text import normalize_label, parse_bigint
from funnelworks.operators.components import connected_components
from funnelworks.operators.joins import skew_join
from funnelworks.sources.folders import materialise


def extract_lead_contacts(changes: DataFrame) -> DataFrame:
    """Return each numeric `lead_id` with every `contact` it has ever had, or null. May contain duplicates.

    Phones are normalized to digits and emails always contain '@', so the two kinds can't collide.
    """
    value = col("item.value")
    is_phone = col("entry.id") == PHONES_FIELD_ID
    digits = nullif(regexp_replace(value, "[^0-9]", ""), lit(""))
    return (
        changes.select(
            parse_bigint("id").alias("lead_id"),
            filter_fields(compact_fields(), PHONES_FIELD_ID, EMAIL_FIELD_ID).alias(
                "fields"
            ),
        )
        .filter("lead_id IS NOT NULL")
        # Most updates don't change a lead's contacts, so deduplicating first leaves few strings to parse.
        .distinct()
        .select("lead_id", explode_outer(parse_field_entries("fields")).alias("entry"))
        .select("*", explode_outer("entry.values").alias("item"))
        .select(
            "lead_id",
            when(is_phone, digits)
            .when(value.contains("@"), normalize_label(value))
            .alias("contact"),
        )
    )


def group_leads_by_contact(changes: DataFrame) -> DataFrame:
    """Return each lead with the minimum id and size of its connected component in the graph of shared contacts.

    Leads sharing a contact are linked to that contact's minimum lead id rather than pairwise, so a phone number
    shared by millions of leads produces only one edge per lead.
    """
    contacts = materialise(
        extract_lead_contacts(changes).withColumn(
            "contact", unhex(sha2("contact", 256))
        )
    )
    contact_stats = (
        contacts.dropna()
        .groupBy("contact")
        .agg(*named_exprs(a="min(lead_id)", n_rows="count(*)"))
    )
    edges = skew_join(contacts, contact_stats.filter("n_rows > 1"), "contact", "n_rows")
    components = connected_components(edges.selectExpr("a", "lead_id AS b"))
    component_stats = components.groupBy("component").agg(
        *named_exprs(first_lead="min(node)", n_leads="count(*)")
    )
    grouped_leads = skew_join(
        components, component_stats, "component", "n_leads"
    ).withColumnRenamed("node", "lead_id")
    return (
        contacts.select("lead_id")
        .distinct()
        .join(grouped_leads, "lead_id", "left")
        .select(
            "lead_id",
            *named_exprs(
                group_id="coalesce(first_lead, lead_id)",
                group_size="coalesce(n_leads, 1)",
            )
        )
    )


def count_customers_per_stage(snapshot: DataFrame, lead_groups: DataFrame) -> DataFrame:
    """Count distinct leads and customers per week, funnel type and stage. An ungrouped lead counts as one customer."""
    group_keys = ["dt", "type_funnel", "voronka"]
    return (
        snapshot.select(*group_keys, "lead_id")
        .dropna()
        .distinct()
        .join(lead_groups, "lead_id", "left")
        .groupBy(*group_keys)
        .agg(
            *named_exprs(
                n_leads="count(*)",
                n_customers="count(DISTINCT coalesce(group_id, lead_id))",
            )
        )
    )
