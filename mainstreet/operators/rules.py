"""Single-consequent association rules derived from frequent itemsets."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
)

from mainstreet.functions.arrays import leave_one_out
from mainstreet.operators.itemsets import count_baskets, build_baskets, contained_sets
from mainstreet.operators.pairs import count_frequent_pairs
from mainstreet.operators.skew import skew_join
from mainstreet.sources.scratch import materialize

_SCORE_EXPRS = (
    "support_count / antecedent_count AS confidence",
    "double(support_count) * basket_count / (double(antecedent_count) * consequent_count) AS lift",
)


@dataclass(frozen=True)
class Thresholds:
    """Confidence and lift thresholds. A rule is strong if it strictly exceeds both."""

    confidence: Fraction = Fraction("0.6")
    lift: Fraction = Fraction(1)


DEFAULT_THRESHOLDS = Thresholds()


def score_rules(itemsets: DataFrame, basket_counts: DataFrame) -> DataFrame:
    """Generate scored rules from itemsets of two or more items, using each item as a consequent.

    Each rule has ``antecedent`` (the remaining items), ``consequent``, ``confidence`` and ``lift``,
    plus the four counts used to compute its scores.
    """
    rules = (
        itemsets.filter("size > 1")
        .select("segment", inline(leave_one_out("items")), "support_count")
        .toDF("segment", "antecedent", "consequent", "support_count")
    )
    singletons = itemsets.filter("size = 1").selectExpr(
        "segment", "items[0] AS consequent", "support_count AS consequent_count"
    )
    consequents = materialize(
        skew_join(singletons, basket_counts, ["segment"]), "consequents"
    )
    antecedents = itemsets.selectExpr(
        "segment", "items AS antecedent", "support_count AS antecedent_count"
    )
    # Only the consequent join is skewed: a common item is the consequent of a large share of all
    # rules, whereas an antecedent has at most one rule per item.
    return (
        skew_join(rules, consequents, ["segment", "consequent"])
        .join(antecedents, ["segment", "antecedent"])
        .selectExpr("*", *_SCORE_EXPRS)
    )


def _ratio_exceeds_sql(numerator: str, denominator: str, threshold: Fraction) -> str:
    # Decimal products are exact and cannot overflow, so a score at the threshold never passes.
    left, right = (
        f"CAST({n} AS decimal(38, 0))"
        for n in (threshold.denominator, threshold.numerator)
    )
    return f"{left} * {numerator} > {right} * {denominator}"


def strong_rules(
    rules: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the scored rules that exceed both thresholds, compared as exact fractions."""
    confidence_filter = _ratio_exceeds_sql(
        "support_count", "antecedent_count", thresholds.confidence
    )
    lift_filter = _ratio_exceeds_sql(
        "support_count * basket_count",
        "antecedent_count * consequent_count",
        thresholds.lift,
    )
    return rules.filter(f"{confidence_filter} AND {lift_filter}")


def drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop each rule for which a more general input rule has equal or higher confidence.

    A more general rule has the same segment and consequent and a proper subset of the antecedent.
    For example, this drops rules that only add an item present in every basket. For a fixed
    consequent, higher confidence implies higher lift, so the strong rules are sufficient as input.
    """
    rules = materialize(rules, "rules")
    antecedents = rules.selectExpr(
        "struct(segment, consequent) AS segment",
        "antecedent AS items",
        "CAST(support_count AS decimal(19, 0)) AS hits",
        "antecedent_count AS cases",
    )
    general_rules = antecedents.toDF(
        "segment", "subset", "simpler_hits", "simpler_cases"
    )
    redundant_rules = (
        skew_join(
            contained_sets(antecedents, antecedents),
            general_rules,
            ["segment", "subset"],
        )
        .filter("subset != items AND simpler_hits * cases >= hits * simpler_cases")
        .selectExpr("segment.*", "items AS antecedent")
    )
    return rules.join(
        redundant_rules.distinct(), ["segment", "antecedent", "consequent"], "left_anti"
    )


def suggest_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Recommend a rule's consequent to baskets that contain its antecedent but lack that item.

    Returns ``(segment, basket, item, rule_count, confidence)``, where ``confidence`` is the maximum
    over the matching rules. Baskets with identical items are matched only once.
    """
    baskets = materialize(baskets.select("segment", "basket", "items"), "baskets")
    rules = rules.selectExpr(
        "segment", "antecedent AS subset", "consequent AS item", "confidence"
    )
    rules = materialize(rules, "rules")
    matched_antecedents = contained_sets(
        baskets.select("segment", "items").distinct(),
        rules.selectExpr("segment", "subset AS items"),
    )
    suggestions = (
        skew_join(matched_antecedents, rules, ["segment", "subset"])
        .filter("NOT array_contains(items, item)")
        .groupBy("segment", "items", "item")
        .agg(count("*").alias("rule_count"), F.max("confidence").alias("confidence"))
    )
    basket_suggestions = skew_join(baskets, suggestions, ["segment", "items"])
    return basket_suggestions.select(
        "segment", "basket", "item", "rule_count", "confidence"
    )


def compare_rules(
    strong_rules_df: DataFrame, basket_items: DataFrame, segments: Sequence[str]
) -> DataFrame:
    """Score each rule that is strong in at least one segment across all ``segments``.

    Counts are exact however small, and a score with a zero denominator is null. ``is_strong`` says
    whether the rule is strong in the row's segment; ``strong_segments`` counts those where it is.
    """
    rules = strong_rules_df.groupBy("antecedent", "consequent").agg(
        collect_set("segment").alias("homes")
    )
    rules = materialize(
        rules.withColumn("segment", explode(lit(list(segments)))), "rules"
    )
    itemset_exprs = {
        "support_count": expr("sort_array(array_append(antecedent, consequent))"),
        "antecedent_count": col("antecedent"),
        "consequent_count": array("consequent"),
    }
    itemsets = rules.select(
        "segment", explode(array(*itemset_exprs.values())).alias("items")
    ).distinct()
    singletons = itemsets.selectExpr(
        "segment", "explode(transform(items, item -> array(item))) AS items"
    )
    baskets = build_baskets(
        basket_items, singletons.distinct().withColumn("size", lit(1))
    )
    weighted_baskets = materialize(
        baskets.groupBy("segment", "items").count(), "baskets"
    )
    counts = (
        contained_sets(weighted_baskets, itemsets)
        .groupBy("segment", "subset")
        .sum("count")
    )
    counts = materialize(counts, "set-counts")
    scored_rules = rules
    for count_col, items in itemset_exprs.items():
        count_lookup = counts.toDF("segment", "items", count_col)
        skew_reference = rules.withColumn("items", items)
        scored_rules = scored_rules.withColumn("items", items)
        scored_rules = skew_join(
            scored_rules,
            count_lookup,
            ["segment", "items"],
            "left",
            like=skew_reference,
        )
    return (
        skew_join(
            scored_rules, count_baskets(basket_items), ["segment"], "left", like=rules
        )
        .fillna({"support_count": 0})
        .selectExpr(
            "antecedent",
            "consequent",
            "segment",
            "support_count",
            *_SCORE_EXPRS,
            "array_contains(homes, segment) AS is_strong",
            "size(homes) AS strong_segments",
        )
    )


def mine_pair_rules(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Mine rules in both directions for each frequent pair in ``(basket, item)`` rows.

    Baskets may contain any number of items.
    """
    basket_items = materialize(basket_items.dropna().distinct(), "members")
    basket_count = basket_items.select("basket").distinct().count()
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(f"count >= {min_support}"),
        "frequent-items",
    )
    pairs = count_frequent_pairs(
        skew_join(basket_items, frequent_items, ["item"], "left_semi"), min_support
    )
    rules = materialize(pairs, "frequent-pairs").selectExpr(
        "stack(2, item_1, item_2, item_2, item_1) AS (antecedent, consequent)",
        "support_count",
        f"{basket_count}L AS basket_count",
    )
    for side in ("antecedent", "consequent"):
        rules = skew_join(rules, frequent_items.toDF(side, f"{side}_count"), [side])
    return rules.selectExpr("antecedent", "consequent", "support_count", *_SCORE_EXPRS)
