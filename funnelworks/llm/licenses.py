"""License detection via an exact set containment join of text blocks and templates, using only built-in functions.

Each block or template is tokenized into its distinct word bigrams. The join follows Xiao et al., "Efficient
similarity joins for near duplicate detection", 2008: tokens are ordered by ascending corpus frequency, and prefix,
length and positional filters prune only the pairs that can't reach the threshold.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    col,
    concat,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from funnelworks.llm.corpus import ascii_lower, select_doc_texts
from funnelworks.llm.license_templates import PHRASES, TEMPLATES
from funnelworks.sources.folders import materialise

# Applied to lowercased text: matches runs of a-z, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLANK_LINE_PATTERN = r"\n[ \t\r]*\n"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    block_separator: str = BLANK_LINE_PATTERN,
) -> DataFrame:
    """Return `doc_id`, `n_words` and sorted arrays of license `matches` and `mentions` for each row of `docs`.

    A match is a `block` (zero-based) that contains at least a `threshold` fraction of a template's tokens, reported
    with the template's `label` and that fraction as `containment`. Every such block is found. Texts are split into
    blocks on the regex `block_separator`, which must not match inside a word. A mention gives the `word` offset
    (zero-based, within the whole text) at which one of the `phrases` starts, and that phrase's `label`.

    Templates need at least two words. They are treated as configuration: only their tokens are counted, ranked and
    broadcast, and no text is shuffled. Null or empty texts have zero words and empty arrays; long texts are not
    truncated. Token frequency ties are broken lexicographically. Duplicate rows each get the same result, and empty
    input produces empty output.
    """
    token_sets = [
        (label, extract_template_bigrams(text))
        for label, texts in templates.items()
        for text in texts
    ]
    if not (
        0 < threshold <= 1 and token_sets and all(tokens for _, tokens in token_sets)
    ):
        raise ValueError(
            "need 0 < threshold <= 1, and templates of at least two words each"
        )
    vocabulary = sorted(set().union(*(tokens for _, tokens in token_sets)))
    scanned = materialise(
        _scan_texts(select_doc_texts(docs), vocabulary, phrases, block_separator)
    )
    blocks = scanned.select("doc_id", posexplode("blocks").alias("block", "tokens"))
    matches = (
        _containment_join(blocks, token_sets, vocabulary, threshold)
        .groupBy("doc_id")
        .agg(
            expr(
                "sort_array(collect_set(struct(block, label, containment))) AS matches"
            )
        )
    )
    return scanned.join(matches, "doc_id", "left").selectExpr(
        "doc_id", "n_words", "coalesce(matches, array()) AS matches", "mentions"
    )


def extract_template_bigrams(text: str) -> set[str]:
    """Return the distinct word bigrams in a template."""
    return {" ".join(bigram) for bigram in pairwise(_split_words(text))}


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _scan_texts(
    texts: DataFrame,
    vocabulary: list[str],
    phrases: Mapping[str, str],
    block_separator: str,
) -> DataFrame:
    """Extract block tokens and mentions in one pass, dropping out-of-vocabulary tokens as they can't add overlap."""

    def extract_tokens(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return array_distinct(F.filter(bigrams, lambda bigram: bigram.isin(vocabulary)))

    blocks = split(ascii_lower(col("text")), block_separator)
    mentions = [
        _find_mentions(col("words"), _split_words(phrase), label)
        for phrase, label in phrases.items()
    ]
    empty_mentions = array().cast("array<struct<word: bigint, label: string>>")
    return (
        texts.withColumn(
            "blocks",
            transform(
                blocks, lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0)
            ),
        )
        .select("doc_id", "blocks", flatten("blocks").alias("words"))
        .select(
            "doc_id",
            size("words").cast("bigint").alias("n_words"),
            sort_array(concat(empty_mentions, *mentions)).alias("mentions"),
            transform("blocks", extract_tokens).alias("blocks"),
        )
    )


def _find_mentions(words: Column, phrase: list[str], label: str) -> Column:
    positions = F.filter(
        sequence(lit(1), size(words)),
        lambda i: F.slice(words, i, len(phrase)) == lit(phrase),
    )
    mentions = transform(
        positions,
        lambda i: struct(
            (i - 1).cast("bigint").alias("word"), lit(label).alias("label")
        ),
    )
    return when(array_contains(words, phrase[0]), mentions).otherwise(array())


def _containment_join(
    blocks: DataFrame,
    token_sets: list[tuple[str, set[str]]],
    vocabulary: list[str],
    threshold: float,
) -> DataFrame:
    """Return one row per block-template pair whose overlap is at least `threshold` times the template's size."""
    token_counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    # Rank is the position in this list, so frequent tokens are the fastest to look up. Sets sort by descending rank.
    tokens_by_frequency = sorted(
        vocabulary, key=lambda token: -token_counts.get(token, 0)
    )

    def rank_tokens(col_name: str) -> Column:
        ranks = transform(
            col_name,
            lambda token: array_position(_array_literal(tokens_by_frequency), token),
        )
        return sort_array(ranks, asc=False)

    min_overlaps = [
        math.ceil(Fraction(threshold).limit_denominator(10**6) * len(tokens))
        for _, tokens in token_sets
    ]
    template_structs = [
        struct(
            lit(label).alias("label"),
            _array_literal(sorted(tokens)).alias("wanted"),
            lit(min_overlap).alias("need"),
        )
        for (label, tokens), min_overlap in zip(token_sets, min_overlaps)
    ]
    template_prefixes = (
        blocks.sparkSession.range(1, numPartitions=1)
        .select(inline(array(*template_structs)))
        .withColumn("wanted", rank_tokens("wanted"))
        .selectExpr(
            "*",
            "posexplode(slice(wanted, 1, size(wanted) - need + 1)) AS (wanted_before, token)",
        )
    )
    block_prefixes = (
        blocks.filter(size("tokens") >= min(min_overlaps))
        .withColumn("tokens", rank_tokens("tokens"))
        .selectExpr(
            "*",
            f"posexplode(slice(tokens, 1, size(tokens) - {min(min_overlaps)} + 1)) AS (tokens_before, token)",
        )
    )
    length_filter = "size(tokens) >= need"
    positional_filter = (
        "least(size(tokens) - tokens_before, size(wanted) - wanted_before) >= need"
    )
    is_first_shared_token = "NOT arrays_overlap(slice(tokens, 1, tokens_before), slice(wanted, 1, wanted_before))"
    return (
        block_prefixes.join(broadcast(template_prefixes), "token")
        .filter(f"{length_filter} AND {positional_filter} AND {is_first_shared_token}")
        .withColumn("overlap", size(array_intersect("tokens", "wanted")))
        .filter("overlap >= need")
        .selectExpr("doc_id", "block", "label", "overlap / size(wanted) AS containment")
    )


def _array_literal(tokens: list[str]) -> Column:
    """Build a constant array from a single string literal instead of one literal per token."""
    return split(lit(",".join(tokens)), ",")
