"""Test the standard analysis queries and value constraints on handwritten rows, and check plans."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mainstreet.functions.aggregates import widen_for_sum
from mainstreet.jobs import analysis as job
from mainstreet.operators import activity, constraints, questions, word_index
from mainstreet.operators.comparing import MismatchError
from mainstreet.plans import analysis, loading
from mainstreet.sources.store import Store
from tests.support import at, row_multiset, make_df, get_executed_plan, row


@pytest.fixture
def business(spark):
    rows = [
        ("b1", "Alpha", "Phoenix", "AZ", None, None, None, Decimal("4.5"), 501),
        ("b2", "Alpha", "Phoenix", "AZ", None, None, None, Decimal("3.5"), 900),
        ("b3", "Gamma", "Lake Las Vegas", "NV", None, None, None, Decimal("2"), 500),
        ("b4", "Delta", "Toronto", None, None, None, None, None, 600),
    ]
    return make_df(spark, "business", rows)


def test_keywords_count_businesses_by_case_sensitive_substring(spark, business):
    texts = [
        ("b1", "I love it"),
        ("b1", "I like it"),
        ("b2", "Love"),
        ("b3", "a glove"),
    ]
    rows = [
        row("review", business_id=business_id, review_text=text)
        for business_id, text in texts
    ]
    review_df = make_df(spark, "review", rows + [row("review", business_id="b4")])
    expected = [("Lake Las Vegas", 1), ("Phoenix", 1), ("Toronto", 0)]
    assert (
        questions.keyword_businesses_by_city(business, review_df).collect() == expected
    )
    index_df = word_index.build_posting_lists(review_df)
    mentions_df = word_index.search(index_df, word_index.summarize_vocabulary(index_df))
    assert (
        questions.count_businesses_by_city(business, mentions_df).collect() == expected
    )
    with pytest.raises(ValueError, match="letters"):
        word_index.search(index_df, index_df, ["love it"])


def test_holiday_checkins_keep_same_name_businesses_separate(spark, business):
    checkin_times = {
        "b1": [
            "2016-02-14 19:00",
            "2017-02-14 20:00",
            "2018-12-31 23:59:59",
            "2019-02-14 12:00",
        ],
        "b2": ["2016-12-31 00:00", "2017-01-01 00:00"],
    }
    checkin_df = make_df(
        spark,
        "checkin",
        [(b, at(t)) for b, times in checkin_times.items() for t in times],
    )
    assert questions.holiday_checkins(business, checkin_df).collect() == [
        ("Alpha", "AZ", 2, "14th February"),
        ("Alpha", "AZ", 1, "31st December"),
        ("Alpha", "AZ", 1, "31st December"),
    ]


def test_category_ratings_count_duplicates_and_sort_nulls_first(spark, business):
    rows = [
        ("b1", "Pizza"),
        ("b1", " Pizza"),
        ("b2", "Pizza"),
        ("b3", "Pizza"),
        ("b4", None),
    ]
    ranked_df = questions.category_state_rating(
        business, make_df(spark, "business_category", rows)
    )
    assert ranked_df.collect() == [(None, None, None), ("Pizza", "AZ", 12.5 / 3)]


def test_rating_sum_has_enough_precision_for_trillions_of_rows(business):
    (sum_field,) = business.agg(F.sum(widen_for_sum("stars"))).schema
    assert sum_field.dataType.precision - sum_field.dataType.scale >= 14


def test_years_to_elite_uses_each_users_first_year(spark):
    member_since = dict(
        a=at("2010-05-01"), b=at("2014-12-31 23:59:59"), c=None, d=at("2016-01-01")
    )
    users = [
        row("user_table", user_id=user_id, member_since=ts)
        for user_id, ts in member_since.items()
    ]
    elite_df = make_df(
        spark, "user_elite", [("a", 2015), ("a", 2014), ("b", 2013), ("c", 2010)]
    )
    assert questions.years_to_elite(
        make_df(spark, "user_table", users), elite_df
    ).first() == (1.5,)


def test_reviewers_after_friends_respects_edge_direction_regardless_of_review_count(
    spark,
):
    review_days = [("busy", "x", 1), ("busy", "y", 3), ("busy", "z", 2)]
    review_days += [("rare", "x", 2), ("rare", "y", 2)]
    rows = [
        row(
            "review",
            user_id=user_id,
            business_id=business_id,
            review_date=at(f"2018-01-0{day}"),
        )
        for user_id, business_id, day in review_days
    ]
    for edge, expected_business_id in (
        (("rare", "busy"), "x"),
        (("busy", "rare"), "y"),
    ):
        friends_df = make_df(spark, "user_friend", [edge])
        counts_df = activity.count_reviewers_after_friends(
            make_df(spark, "review", rows), friends_df
        )
        assert counts_df.filter("after_friend_count > 0").collect() == [
            (expected_business_id, 2, 1)
        ]


def test_value_constraints_report_nulls_and_count_code_points(spark):
    df = make_df(spark, "id string", [("ab",), ("😀é",), ("abc",), (None,)])
    assert row_multiset(constraints.find_invalid_lengths(df, "id", 2)) == row_multiset(
        [("abc",), (None,)]
    )
    assert row_multiset(
        constraints.find_disallowed_values(df, "id", ["ab", "abc"])
    ) == row_multiset([("😀é",), (None,)])


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (analysis.keyword_businesses_by_city, "business_count"),
        (analysis.holiday_checkins, "checkin_count"),
        (analysis.category_state_rating, "avg_stars"),
        (loading.feed_to_category_rating, "avg_stars"),
    ],
)
def test_rankings_sort_descending_with_nulls_first(spark, sample_dir, query, column):
    values = [record[column] for record in query(spark, sample_dir).collect()]
    assert values == sorted(
        values, key=lambda value: (value is None, value or 0), reverse=True
    )


def test_plans_limit_scans_push_down_filters_and_prune_columns(spark, sample_dir):
    assert (
        get_executed_plan(analysis.holiday_checkins(spark, sample_dir)).count(
            "FileScan"
        )
        == 2
    )
    rating_plan = get_executed_plan(analysis.category_state_rating(spark, sample_dir))
    assert "GreaterThan(review_count,500)" in rating_plan
    assert "review_text" not in get_executed_plan(
        analysis.votes_by_stars(spark, sample_dir)
    )


def test_analysis_job_fails_on_result_mismatch(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        job, "lay_out_checkins", lambda checkin_df, _path: checkin_df.limit(0)
    )
    with pytest.raises(MismatchError, match="holiday_checkins"):
        job.analyze(Store(spark, sample_dir), str(tmp_path))
    written_df = Store(spark, str(tmp_path / "before")).read("votes_by_stars")
    assert row_multiset(written_df) == row_multiset(
        analysis.votes_by_stars(spark, sample_dir)
    )
