"""Join lead cards to movements to add names and tags, apply the tag rule and compute row multiplicity.

Card ids aren't unique, so each snapshot row fans out to one copy per matching card:

| movement            | name from                      | tags from | tag rule applied to                |
| ------------------- | ------------------------------ | --------- | ---------------------------------- |
| new lead's stages   | each card                      | that card | that card                          |
| older lead's stages | each card in the lead's funnel | no card   | each distinct name among the cards |
| loss                | each card                      | each card | the card that supplies the tags    |

A card admits a movement if it passes the tag rule. A movement with no matching card is kept once, with an empty
name and tags. Stage movements look up their names by numeric id, so '007' matches card 7;
all other matches compare ids as strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.tags import website_tag_count
from funnelworks.operators.joins import broadcast_if_small
from funnelworks.plans.snapshot.movements import SnapshotScope
from funnelworks.sources.folders import materialise

# Whether the card id in `card_key` matches the lead's id as a string and as a number, respectively.
_TEXT_ID_MATCHES = "id = CAST(card_key AS string)"
_HAS_NUMERIC_ID = "lead_id IS NOT NULL"

_IS_NEW_STAGES = "(is_new AND NOT is_loss)"

# Casting the join keys to strings forces a separate shuffle on an aggregated side, which AQE needs to split skewed keys.
_SAME_CARD_ID = "CAST(card_key AS string) = CAST(card_id AS string)"

# Leads with more distinct cards than this are salted, with about this many cards per salt bucket.
CARDS_PER_SALT = 200


def with_card_texts(
    movements: DataFrame, cards: DataFrame, scope: SnapshotScope
) -> DataFrame:
    """Return the movements that pass the tag rule, with `name_lead`, `tags` and their multiplicity in `copies`.

    Cards are filtered to leads with movements, duplicates are pre-aggregated before the join, and leads with many
    distinct cards are salted. Both sides of each join come directly from a shuffle, so adaptive query execution (AQE)
    can split partitions skewed by a lead with many movements.
    """
    keyed_movements = materialise(_with_card_key(movements))
    distinct_cards = materialise(
        _prepare_cards(cards)
        .join(
            keyed_movements.select("card_key").distinct(),
            expr(_SAME_CARD_ID),
            "left_semi",
        )
        .groupBy("card_id", "card_funnel", "card_name", "card_tags", "website_tags")
        .agg(*named_exprs(n_cards="count(*)"))
    )
    skewed_keys = (
        distinct_cards.groupBy(*named_exprs(crowd_id="card_id"))
        .agg(
            *named_exprs(
                n_salts=f"ceil(count(*) / {CARDS_PER_SALT})",
                funnels="collect_set(CAST(card_funnel AS string))",
            )
        )
        .filter("n_salts > 1")
    )
    skewed_keys = broadcast_if_small(materialise(skewed_keys))
    joined = keyed_movements.join(skewed_keys, expr("card_key = crowd_id"), "left")
    distinct_cards = distinct_cards.join(
        skewed_keys, expr("card_id = crowd_id"), "left"
    ).drop("crowd_id", "funnels")

    def build_name_condition(in_funnel: str) -> str:
        return f"IF(is_loss, {_TEXT_ID_MATCHES}, {_HAS_NUMERIC_ID} AND (is_new OR {in_funnel}))"

    card_in_funnel = "pipeline_id = CAST(card_funnel AS string)"
    any_in_funnel = "array_contains(funnels, pipeline_id)"
    joined = _salted_left_join(
        joined,
        distinct_cards,
        build_name_condition(card_in_funnel),
        build_name_condition(any_in_funnel),
    )
    if scope.is_new and scope.is_loss is False:
        joined = joined.withColumns(
            dict.fromkeys(["admitting_text", "fewest_tags", "n_admitting"], lit(None))
        )
    else:
        tag_rule_lookup = (
            distinct_cards.selectExpr(
                "*",
                "stack(2, true, card_tags, false, card_name) AS (for_loss, admitting_text)",
            )
            .groupBy("card_id", "n_salts", "for_loss", "admitting_text")
            .agg(
                *named_exprs(
                    fewest_tags="min(website_tags)",
                    n_admitting="IF(for_loss, sum(n_cards), 1)",
                )
            )
        )
        needs_lookup = f"{_TEXT_ID_MATCHES} AND NOT {_IS_NEW_STAGES}"
        joined = _salted_left_join(
            joined,
            tag_rule_lookup,
            f"is_loss = for_loss AND {needs_lookup}",
            needs_lookup,
        )
    passes_tag_rule = f"coalesce(IF({_IS_NEW_STAGES}, website_tags, fewest_tags), 0) < {scope.tag_rule.value}"
    return joined.filter(passes_tag_rule).selectExpr(
        *movements.columns,
        "coalesce(card_name, '') AS name_lead",
        "coalesce(CASE WHEN is_loss THEN admitting_text WHEN is_new THEN card_tags END, '') AS tags",
        "coalesce(n_cards, 1) * coalesce(n_admitting, 1) AS copies",
    )


def with_card_counts(
    movements: DataFrame, cards: DataFrame, scope: SnapshotScope
) -> DataFrame:
    """Return one funnel's movements that pass the tag rule, once each, using card counts to avoid join fan-out.

    `n_rows` is the multiplicity of each of the movement's snapshot rows, `n_cards` is the lead's card count, and
    `website_tags` is the minimum website tag count among the cards the rule applies to, or 0 if there are none.
    """
    passes_tag_rule = f"website_tags < {scope.tag_rule.value}"
    card_counts = (
        _prepare_cards(cards)
        .groupBy("card_id")
        .agg(
            *named_exprs(
                cards="count(*)",
                cards_in_funnel=f"count_if(card_funnel = {scope.funnel_id:d})",
                admitting_cards=f"count_if({passes_tag_rule})",
                admitting_names=f"count(DISTINCT CASE WHEN {passes_tag_rule} THEN card_name END)",
                fewest_tags="min(website_tags)",
            )
        )
    )
    n_rows = f"""
        CASE WHEN cards IS NULL THEN 1
             WHEN is_loss THEN IF({_TEXT_ID_MATCHES}, cards * admitting_cards, 1)
             WHEN is_new THEN IF({_HAS_NUMERIC_ID}, admitting_cards, 1)
             ELSE IF({_TEXT_ID_MATCHES}, admitting_names, 1) * IF({_HAS_NUMERIC_ID}, greatest(cards_in_funnel, 1), 1) END
    """
    has_matching_card = f"cards IS NOT NULL AND IF({_IS_NEW_STAGES}, {_HAS_NUMERIC_ID}, {_TEXT_ID_MATCHES})"
    return (
        _with_card_key(movements)
        .join(card_counts, expr(_SAME_CARD_ID), "left")
        .selectExpr(
            *movements.columns,
            f"{n_rows} AS n_rows",
            "coalesce(cards, 0) AS n_cards",
            f"IF({has_matching_card}, fewest_tags, 0) AS website_tags",
        )
        .filter(passes_tag_rule)
    )


def _salted_left_join(
    left: DataFrame, right: DataFrame, condition: str, has_match: str
) -> DataFrame:
    """Left join on card id, salt and `condition`. Both sides need `n_salts`, which is null unless the key is skewed.

    AQE can split only the left side of a left join, so the right side is salted. A left row with a skewed key is
    replicated to every salt if `has_match` is true. Otherwise it gets one salt, so an unmatched row is kept exactly once.
    """
    salt_expr = f"pmod(xxhash64({', '.join(right.columns)}), coalesce(n_salts, 1)) AS entry_salt"
    right = right.selectExpr("* EXCEPT (n_salts)", salt_expr)
    return (
        left.selectExpr("*", f"IF({has_match}, coalesce(n_salts, 1), 1) AS n_visits")
        .selectExpr("*", "explode(sequence(0L, n_visits - 1)) AS salt")
        .join(
            right,
            expr(f"card_key = card_id AND salt = entry_salt AND {condition}"),
            "left",
        )
        .filter("card_id IS NOT NULL OR n_visits = 1")
        .drop("n_visits", "salt", "entry_salt", "card_id")
    )


def _with_card_key(movements: DataFrame) -> DataFrame:
    """Add the join key `card_key`: the lead's numeric id, or a hash of a non-numeric id to avoid skew on null keys."""
    return movements.selectExpr(
        "*", "coalesce(try_cast(id AS bigint), xxhash64(id)) AS card_key"
    )


def _prepare_cards(cards: DataFrame) -> DataFrame:
    return cards.select(
        website_tag_count().alias("website_tags"),
        *named_exprs(
            card_id="id",
            card_funnel="pipeline_id",
            card_name="coalesce(name, '')",
            card_tags="coalesce(tags, '')",
        ),
    )
