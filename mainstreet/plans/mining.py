"""Queries for frequent category itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession

from mainstreet.functions.arrays import join_sorted
from mainstreet.jobs import mining
from mainstreet.operators import cohort, itemsets, rules
from mainstreet.operators.listings import get_distinct_categories
from mainstreet.operators.pairs import count_frequent_pairs
from mainstreet.operators.skew import skew_join
from mainstreet.plans._workspace import create_empty_store, read_table, read_tables
from mainstreet.sources.scratch import materialize, scratch_path
from mainstreet.sources.store import Store

# Minimum support (number of users) for an association rule between two businesses.
CO_REVIEW_SUPPORT = 5


def _load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, "business", "business_category")
    return cohort.build_segment_members(cohort.build_cohort(*tables))


def _materialize_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_load_members(spark, data_dir), "members")


def _mine_and_score_rules(members: DataFrame) -> DataFrame:
    return rules.score_rules(
        itemsets.mine_frequent_itemsets(members), itemsets.count_baskets(members)
    )


def _format_itemsets(itemsets_df: DataFrame) -> DataFrame:
    return itemsets_df.withColumn("items", join_sorted("items"))


def _format_rules(rules_df: DataFrame) -> DataFrame:
    antecedent = join_sorted("antecedent").alias("antecedent")
    return rules_df.select(
        "segment", antecedent, "consequent", "support_count", "confidence", "lift"
    )


def restaurant_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized mining cohort: all category rows for restaurants in four cities."""
    return mining.get_or_build_cohort(Store(spark, data_dir), create_empty_store(spark))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant count and minimum support for each city segment."""
    counts = itemsets.count_baskets(_load_members(spark, data_dir))
    sizes = cohort.DEFAULT_COHORT_CONFIG.segments(spark).join(counts, "segment", "left")
    return sizes.selectExpr(
        "segment", "zeroifnull(basket_count) AS basket_count", "min_support"
    )


def frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual categories that meet each segment's minimum support."""
    singletons = mining.materialize_itemsets(
        _load_members(spark, data_dir), create_empty_store(spark), max_size=1
    )
    return singletons.selectExpr("segment", "items[0] AS category", "support_count")


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses for each pair of co-occurring categories."""
    members = get_distinct_categories(read_table(spark, data_dir, "business_category"))
    counts = count_frequent_pairs(members.toDF("basket", "item"))
    return counts.toDF("category_1", "category_2", "business_count")


def candidate_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category triples whose pairs are all frequent, with their support counts."""
    triples = itemsets.candidate_triples(_materialize_members(spark, data_dir))
    category_exprs = (f"items[{i}] AS category_{i + 1}" for i in range(3))
    return triples.selectExpr(
        "segment", *category_exprs, "support_count", "is_frequent"
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category itemsets of any size that meet their segment's minimum support."""
    members = _materialize_members(spark, data_dir)
    return _format_itemsets(
        mining.materialize_itemsets(members, create_empty_store(spark))
    )


def itemset_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop mining after pairs, resume the run, and count the frequent itemsets by size."""
    members = _materialize_members(spark, data_dir)
    output_store = create_empty_store(spark)
    mining.materialize_itemsets(members, output_store, max_size=2)
    return itemsets.count_itemsets_per_level(
        mining.materialize_itemsets(members, output_store)
    )


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent itemsets, flagging those that are maximal."""
    itemsets_df = itemsets.mine_frequent_itemsets(_materialize_members(spark, data_dir))
    return _format_itemsets(itemsets.find_closed_itemsets(itemsets_df))


def scored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for every single-consequent rule, including weak rules."""
    return _format_rules(_mine_and_score_rules(_materialize_members(spark, data_dir)))


def mine_city_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full mining job and return its strong rules."""
    return _format_rules(
        mining.mine(Store(spark, data_dir), scratch_path(spark, "mining"))
    )


def nonredundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strong rules for which no more general rule has equal or higher confidence."""
    strong_rules = rules.strong_rules(
        _mine_and_score_rules(_materialize_members(spark, data_dir))
    )
    return _format_rules(rules.drop_redundant_rules(strong_rules))


def compare_city_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each city's strong rules in all four cities to identify city-specific patterns."""
    members = _materialize_members(spark, data_dir)
    strong_rules = rules.strong_rules(_mine_and_score_rules(members))
    comparison = rules.compare_rules(
        strong_rules, members, list(cohort.MIN_SUPPORT_BY_SEGMENT)
    )
    return comparison.withColumn("antecedent", join_sorted("antecedent"))


def all_city_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine strong restaurant rules for every city, scaling minimum support with city size."""
    members = cohort.build_city_members(
        *read_tables(spark, data_dir, "business", "business_category")
    )
    strong_rules = rules.strong_rules(
        _mine_and_score_rules(materialize(members, "members"))
    )
    return _format_rules(strong_rules).withColumnRenamed("segment", "city")


def suggest_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories predicted by the strong rules but missing from a restaurant's listing."""
    members = _materialize_members(spark, data_dir)
    itemsets_df = itemsets.mine_frequent_itemsets(members)
    strong_rules = rules.strong_rules(
        rules.score_rules(itemsets_df, itemsets.count_baskets(members))
    )
    suggestions = rules.suggest_items(
        itemsets.build_baskets(members, itemsets_df), strong_rules
    )
    return suggestions.withColumnsRenamed({"basket": "business_id", "item": "category"})


def itemset_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean restaurant rating and total check-ins for each frequent itemset.

    Metrics are summed during mining to avoid joining itemsets back to their restaurants.
    """
    business, checkin = read_tables(spark, data_dir, "business", "checkin")
    checkin_counts = checkin.groupBy("business_id").count()
    metrics = business.join(checkin_counts, "business_id", "left").selectExpr(
        "business_id AS basket",
        "bigint(stars * 100) AS star_hundredths",
        "bigint(stars IS NOT NULL) AS rated",
        "zeroifnull(count) AS checkin_rows",
    )
    members = materialize(
        skew_join(_load_members(spark, data_dir), metrics, ["basket"]), "members"
    )
    itemsets_df = itemsets.mine_frequent_itemsets(members, totals=metrics.columns[1:])
    avg_stars_expr = "try_divide(star_hundredths / 100, rated) AS avg_stars"
    return _format_itemsets(itemsets_df).selectExpr(
        "segment", "items", "support_count", avg_stars_expr, "checkin_rows"
    )


def co_reviewed_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules of the form "users who reviewed business A also reviewed business B"."""
    review = read_table(spark, data_dir, "review")
    members = review.selectExpr("user_id AS basket", "business_id AS item")
    return rules.mine_pair_rules(members, CO_REVIEW_SUPPORT)
