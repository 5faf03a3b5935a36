"""Approximate aggregations in bounded memory, each with a documented error."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    get,
    inline,
    isnotnull,
    lit,
    struct,
)

from mainstreet.functions.text import quoted
from mainstreet.operators.itemsets import mine_frequent_itemsets
from mainstreet.operators.skew import skew_join
from mainstreet.sources.scratch import materialize

# 2^14 registers: at most 16 KB per sketch, a standard error of 0.8%, and near-exact small counts.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Each scan task builds partial sketches, and a single task merges them for each group. Capping the
# number of scan tasks keeps the merge cost from growing with the table.
MAX_SKETCHING_TASKS = 4_096


def _hll_sketch_sql(column: str) -> str:
    # Hash first to support all data types and to count empty strings, which the sketch would skip.
    return f"hll_sketch_agg(xxhash64({column}), {HLL_BITS}) FILTER (WHERE {column} IS NOT NULL)"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` and ``null_count`` and a ``distinct_estimate`` per column."""

    def build_column_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({quoted(name)} IS NULL) AS null_count"),
            F.expr(
                f"hll_sketch_estimate({_hll_sketch_sql(quoted(name))}) AS distinct_estimate"
            ),
        )

    profile = array(*map(build_column_stats, df.columns)).alias("profile")
    return df.coalesce(MAX_SKETCHING_TASKS).agg(profile).select(inline("profile"))


def estimate_city_reviewers(review: DataFrame, business: DataFrame) -> DataFrame:
    """Estimate the distinct reviewers in each city, per year and overall (period ``all``).

    The overall estimate merges the yearly sketches, so the reviews are read only once.
    """
    valid_reviews = review.dropna(subset=["user_id", "review_date"])
    review_years = valid_reviews.selectExpr(
        "business_id", "user_id", "year(review_date) AS year"
    )
    yearly_sketches = (
        skew_join(review_years, business.select("business_id", "city"), ["business_id"])
        .coalesce(MAX_SKETCHING_TASKS)
        .groupBy("city", "year")
        .agg(F.expr(f"{_hll_sketch_sql('user_id')} AS sketch"))
    )
    return (
        yearly_sketches.selectExpr(
            "*", "explode(array(format_string('%04d', year), 'all')) AS period"
        )
        .groupBy("city", "period")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS reviewer_estimate"))
    )


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    measures: Mapping[str, str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the exact ``value_count`` and an ``estimate`` per group, measure and percentile.

    ``measures`` maps names to integer-valued SQL expressions. Each estimate is an observed value.
    """
    quantiles_sql = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    summaries_sql = ", ".join(f"""struct(
            '{name}' AS measure,
            count({expr}) AS value_count,
            percentile_approx(bigint({expr}), array({quantiles_sql}), {QUANTILE_ACCURACY}) AS estimates
        )""" for name, expr in measures.items())
    percentile = get(lit(list(percentiles)), "place").alias("percentile")
    return (
        df.coalesce(MAX_SKETCHING_TASKS)
        .groupBy(group_col)
        .agg(F.expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr(group_col, "inline(summaries)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .select(group_col, "measure", percentile, "value_count", "estimate")
    )


def heavy_hitters(df: DataFrame, column: str, one_in: int = 1_000) -> DataFrame:
    """Return the values in at least ``1 / one_in`` of the non-null rows, with their ``count``.

    A Misra-Gries summary with ``2 * one_in`` counters finds candidates with no false negatives. A
    second pass counts only those candidates. Neither pass shuffles more than that many values per
    task.
    """
    values = df.select(column).dropna()
    summary = values.coalesce(MAX_SKETCHING_TASKS).freqItems([column], 1 / (2 * one_in))
    candidates = broadcast(
        summary.toDF("values").selectExpr("explode(values) AS candidate")
    )
    joined_df = values.join(candidates, col(column) == col("candidate"), "left")
    counts = materialize(joined_df.groupBy("candidate").count(), "heavy-hitters")
    total = counts.agg(F.sum("count")).scalar()
    frequent_values = counts.filter(
        isnotnull("candidate") & (col("count") * one_in >= total)
    )
    return frequent_values.toDF(column, "count")


def estimate_frequent_itemsets(
    basket_items: DataFrame, min_share: float = 0.01, min_count: int = 10
) -> DataFrame:
    """Return ``(items, size, share_estimate)`` for itemsets in at least ``min_share`` of baskets.

    ``basket_items`` must contain non-null ``(basket, item)`` rows. There is no sampling, so the
    shares are exact. This is fast because a high support threshold leaves few frequent items, and
    baskets with the same frequent items are merged.
    """
    basket_items = materialize(basket_items.distinct(), "members")
    basket_count = basket_items.select("basket").distinct().count()
    min_support = max(min_count, math.floor(min_share * basket_count))
    single_segment_df = basket_items.selectExpr(
        "0 AS segment", f"{min_support} AS min_support", "*"
    )
    itemsets = mine_frequent_itemsets(single_segment_df)
    return itemsets.selectExpr(
        "items", "size", f"support_count / {basket_count} AS share_estimate"
    )
