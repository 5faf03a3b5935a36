"""Tests that approximate results stay within their stated error bounds."""

import math
import random
from collections import Counter, defaultdict

import pytest

from mainstreet.operators import sketches
from mainstreet.plans import estimates
from mainstreet.schema import TABLES
from tests.support import make_df, sql_rows


@pytest.fixture(params=["sf0.1", "awkward_dir", "empty_dir"])
def data_dir(request, data_root):
    if request.param.startswith("sf"):
        return f"{data_root}/{request.param}"
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_users_per_city(spark, data_dir):
    expected = sql_rows(
        data_dir,
        """SELECT city, coalesce(period, 'all'), count(DISTINCT user_id)
        FROM (SELECT *, strftime(review_date, '%Y') AS period FROM review) r
            JOIN business USING (business_id)
        WHERE user_id IS NOT NULL AND period IS NOT NULL GROUP BY city, ROLLUP (period)""",
    )
    result = estimates.approx_city_reviewers(spark, data_dir).collect()
    assert {(c, p): n for c, p, n in result} == {
        (c, p): approx_count(n) for c, p, n in expected
    }


def test_column_profile(spark, data_dir):
    query = " UNION ALL ".join(
        f"""SELECT '{table}', '{name}', count(*), count(*) - count({name}), count(DISTINCT {name})
        FROM {table}"""
        for table, schema in TABLES.items()
        for name in schema.names
    )
    expected = [
        (*exact, approx_count(distinct))
        for *exact, distinct in sorted(sql_rows(data_dir, query))
    ]
    result = estimates.approx_column_profile(spark, data_dir).collect()
    assert sorted(map(tuple, result)) == expected


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    values_by_group = defaultdict(list)
    query = "SELECT stars, useful, funny, cool, length(review_text) FROM review"
    for stars, *values in sql_rows(data_dir, query):
        for measure, value in zip(("useful", "funny", "cool", "length"), values):
            if value is not None:
                values_by_group[stars, measure].append(value)
    result = estimates.approx_review_quantiles(spark, data_dir).collect()
    assert Counter(r[:3] for r in result) == Counter(
        (*k, p) for k in values_by_group for p in (50, 90, 99)
    )
    for stars, measure, percentile, count, estimate in result:
        sorted_values = sorted(values_by_group[stars, measure])
        min_rank = max(math.floor(count * (percentile - 0.5) / 100), 1)
        assert count == len(sorted_values)
        assert (
            estimate
            in sorted_values[min_rank - 1 : math.ceil(count * (percentile + 0.5) / 100)]
        )


def test_busiest_businesses(spark, data_dir):
    query = """SELECT business_id, count(*) AS n FROM checkin WHERE business_id IS NOT NULL
        GROUP BY business_id QUALIFY n * 1000 >= sum(n) OVER ()"""
    result_df = estimates.approx_busiest_businesses(spark, data_dir)
    assert sorted(result_df.collect()) == sorted(sql_rows(data_dir, query))


def test_finds_heavy_hitter_among_many_rare_values(spark):
    df = spark.range(0, 50_000, numPartitions=7).selectExpr(
        "IF(id % 100 = 99, -1, id) AS value"
    )
    assert sketches.heavy_hitters(df, "value", one_in=100).collect() == [(-1, 500)]


def itemset_supports(basket_items, min_support, min_count):
    baskets_by_item = defaultdict(set)
    for basket, item in basket_items:
        baskets_by_item[item].add(basket)
    all_baskets = {basket for basket, _ in basket_items}
    supports, stack = {}, [((), all_baskets)]
    while stack:
        items, baskets = stack.pop()
        for item in baskets_by_item:
            matching_baskets = (
                baskets & baskets_by_item[item]
                if not items or item > items[-1]
                else set()
            )
            if len(matching_baskets) >= max(min_count, min_support * len(all_baskets)):
                supports["|".join((*items, item))] = len(matching_baskets) / len(
                    all_baskets
                )
                stack.append(((*items, item), matching_baskets))
    return supports


def assert_frequent_itemsets(result, basket_items, min_support, tolerance):
    allowed = itemset_supports(basket_items, min_support / 2, 5)
    assert (
        itemset_supports(basket_items, min_support, 10).keys()
        <= result.keys()
        <= allowed.keys()
    )
    assert result == {
        items: pytest.approx(allowed[items], abs=tolerance) for items in result
    }


def test_frequent_category_itemsets(spark, data_dir):
    basket_items = sql_rows(
        data_dir,
        """SELECT business_id, trim(category, ' ') FROM business_category
        WHERE business_id IS NOT NULL AND category IS NOT NULL""",
    )
    result = estimates.approx_frequent_itemsets(spark, data_dir).collect()
    assert_frequent_itemsets(
        {items: support for items, _, support in result}, basket_items, 0.01, 0.005
    )


def test_frequent_itemset_support_counts_every_basket(spark):
    rng = random.Random(1)
    probabilities = {"a": 0.7, "b": 0.5, "c": 0.3, "d": 0.11, "e": 0.02}
    basket_items = [
        (n, item)
        for n in range(30_000)
        for item in probabilities
        if rng.random() < probabilities[item]
    ]
    df = make_df(spark, "basket int, item string", basket_items)
    result = sketches.estimate_frequent_itemsets(df, min_share=0.1).collect()
    assert {
        "|".join(items): support for items, _, support in result
    } == itemset_supports(basket_items, 0.1, 10)
