"""Hand-computed boundary cases for each query. All rows are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from mainstreet.plans import (
    analysis,
    dependencies,
    documents,
    merging,
    mining,
    quality,
    streams,
)
from mainstreet.schema import TABLES
from tests.support import assert_same_rows, at, make_feed_line_rows, row, write_tables

ANCHOR_CATEGORY = "Restaurants"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        return query(spark, write_tables(tmp_path, **tables))

    return run_query


def businesses(columns, *values):
    """Build business rows with IDs b0, b1, etc., assigning ``values`` to the named ``columns``."""
    records = (dict(zip(columns.split(), row_values)) for row_values in values)
    return [
        row("business", business_id=f"b{n}", **fields)
        for n, fields in enumerate(records)
    ]


def restaurants(**baskets_by_city):
    """Build the business and business_category tables with one restaurant per basket.

    Each letter in a basket becomes a category, in addition to ``ANCHOR_CATEGORY``.
    """
    listings = [
        (city, basket)
        for city, baskets in baskets_by_city.items()
        for basket in baskets
    ]
    categories = [
        (f"b{n}", c)
        for n, (_, basket) in enumerate(listings)
        for c in (*basket, ANCHOR_CATEGORY)
    ]
    return {"business": businesses("city", *listings), "business_category": categories}


def test_activity_summary_avoids_join_fanout(run):
    ratings = [("u", Decimal(5)), ("u", Decimal(2)), (None, None)]
    result_df = run(
        analysis.business_activity_summary,
        business=businesses("", (), ()),
        review=[
            row("review", business_id="b0", user_id=u, stars=stars)
            for u, stars in ratings
        ],
        tip=[row("tip", business_id="b0", tip_date=at("2018-05-01"))] * 2,
        checkin=[("b0", at("2017-01-01")), ("b0", None), ("gone", at("2019-01-01"))],
    )
    expected = [
        ("b0", 3, 2, 2, 1, 3.5, at("2018-05-01")),
        ("b1", 0, 0, 0, 0, None, None),
    ]
    assert_same_rows(result_df, expected)


def test_holiday_uplift_uses_exact_three_year_boundaries(run):
    times = [
        "2015-12-31 23:59:59",
        "2016-01-01",
        "2016-02-14",
        "2018-12-31 23:59:59",
        "2019-01-01",
    ]
    result_df = run(
        analysis.holiday_uplift_by_category,
        checkin=[("b", at(time)) for time in (*times, times[2])],
        business_category=[("b", "Bars"), ("b", " Bars"), ("b", None)],
    )
    counts = {"14th February": 2, "4th July": 0, "31st December": 1}
    assert_same_rows(
        result_df,
        [("Bars", day, n, 4, n / 3 / (4 / 1096)) for day, n in counts.items()],
    )


def test_review_is_elite_only_in_elite_year(run):
    review_values = [("u", "2017-12-31 23:59:59", "é🙂"), ("u", "2018-01-01", "")]
    reviews = [
        row("review", user_id=user, review_date=at(time), review_text=text)
        for user, time, text in [*review_values, (None, "2018-06-01", None)]
    ]
    result_df = run(
        analysis.elite_review_comparison, review=reviews, user_elite=[("u", 2017)] * 2
    )
    assert_same_rows(
        result_df, [(2017, True, 1, None, None, 2.0), (2018, False, 2, None, None, 0.0)]
    )


def test_top_ten_breaks_ties_by_business_id(run):
    metrics = [(Decimal(4), None)] * 9 + [
        (Decimal(4), 0),
        (Decimal(5), None),
        (None, 9),
    ]
    result_df = run(
        analysis.top_businesses_by_city_category,
        business=businesses(
            "city stars review_count", *(("Mesa ", *values) for values in metrics)
        ),
        business_category=[
            (f"b{n}", name) for n in range(12) for name in ("Tea", " Tea")
        ],
    )
    ranked_ids = ["b10", "b9", *(f"b{n}" for n in range(8))]
    assert_same_rows(
        result_df.select("position", "business_id"), enumerate(ranked_ids, 1)
    )


def test_duplicate_matching_ignores_only_spaces_and_ascii_case(run):
    listings = [
        ("Café Uno", 1.0),
        ("CAFé  UNO", 1.0),
        ("CAFÉ UNO", 1.0),
        ("Café\tUno", 1.0),
    ]
    listings += [("Café Uno", 2.0), (None, 1.0), (None, 1.0)]
    rows = businesses(
        "name latitude longitude", *((*listing, 0.0) for listing in listings)
    )
    result_df = run(quality.duplicate_business_listings, business=rows)
    assert_same_rows(result_df, [("b0", "b0", 2), ("b1", "b0", 2)])


def test_functional_dependency_treats_null_as_value_on_both_sides(run):
    addresses = [
        ("A", None, "Mesa", "AZ"),
        ("B", None, None, "AZ"),
        ("C", "1", "Mesa ", "NV"),
    ]
    rows = businesses("name postal_code city state", *addresses, addresses[0])
    result_df = run(dependencies.dependency_violations, business=rows)
    assert_same_rows(result_df, [("postal_code", "city", None, None, 3, 2, 1)])


def test_candidate_triple_of_frequent_pairs_can_have_zero_support(run):
    result_df = run(
        mining.candidate_triples,
        **restaurants(Dallas=["AB", "AC", "BC"] * 5 + ["AD"] * 4),
    )
    anchor_triples = [
        ("Dallas", *pair, ANCHOR_CATEGORY, 5, True) for pair in ("AB", "AC", "BC")
    ]
    assert_same_rows(result_df, [("Dallas", *"ABC", 0, False), *anchor_triples])


def test_itemset_is_closed_if_every_superset_has_lower_support(run):
    result_df = run(mining.closed_itemsets, **restaurants(Denver=["AB"] * 5 + ["A"]))
    expected = [
        (f"A|{ANCHOR_CATEGORY}", 2, 6, False),
        (f"A|B|{ANCHOR_CATEGORY}", 3, 5, True),
    ]
    assert_same_rows(result_df.drop("segment"), expected)


def test_support_of_exactly_one_percent_meets_threshold(run):
    cities = {"Even": ["AB"] * 6 + [""] * 594, "Over": ["AB"] * 6 + [""] * 595}
    rules = [
        ("A", "B"),
        ("B", "A"),
        (f"A|{ANCHOR_CATEGORY}", "B"),
        (f"B|{ANCHOR_CATEGORY}", "A"),
    ]
    result_df = run(mining.all_city_rules, **restaurants(**cities))
    assert_same_rows(result_df, [("Even", *rule, 6, 1.0, 100.0) for rule in rules])


def test_category_suggestions_require_confidence_above_sixty_percent(run):
    cities = {
        "Dallas": ["A"] * 3 + ["AB"] * 5 + [""],
        "Denver": ["A"] * 4 + ["AB"] * 6 + [""],
    }
    result_df = run(mining.suggest_missing_categories, **restaurants(**cities))
    assert_same_rows(result_df, [("Dallas", f"b{n}", "B", 2, 5 / 8) for n in range(3)])


def test_rule_is_scored_in_cities_where_infrequent_or_absent(run):
    cities = {
        "Dallas": ["AB"] * 5 + [""],
        "Denver": ["AB", "A", "", ""],
        "Phoenix": ["A"],
    }
    result_df = run(mining.compare_city_rules, **restaurants(**cities)).filter(
        "antecedent = 'A'"
    )
    expected = [
        ("B", "Dallas", 5, 1.0, 1.2, True, 1),
        ("B", "Denver", 1, 0.5, 2.0, False, 1),
        ("B", "Phoenix", 0, 0.0, None, False, 1),
        ("B", "Las", 0, None, None, False, 1),
    ]
    assert_same_rows(result_df.drop("antecedent"), expected)


def test_merge_deduplicates_stored_reviews_by_column_precedence(run):
    ascending_values = {
        "useful": (None, -1),
        "funny": (1, 2),
        "cool": (9, 10),
        "review_date": (at("2010-01-01"), at("2011-01-01")),
        "stars": (Decimal(1), Decimal(2)),
        "review_text": ("Z", "a"),
        "business_id": ("a", "é"),
        "user_id": (None, ""),
    }
    low, high = (
        {name: pair[i] for name, pair in ascending_values.items()} for i in (0, 1)
    )
    columns = list(ascending_values)
    retained_rows = []
    dropped_rows = []
    for index, name in enumerate(columns):
        retained_rows.append(row("review", review_id=name, **low | {name: high[name]}))
        lower_priority_fields = {
            column: high[column] for column in columns[index + 1 :]
        }
        dropped_rows.append(
            row("review", review_id=name, **low | lower_priority_fields)
        )
    result_df = run(merging.merge_reviews, review=dropped_rows + retained_rows)
    assert_same_rows(result_df, [(*review, "stored") for review in retained_rows])


def test_review_is_on_time_up_to_exactly_168_hours(run):
    # This week spans a daylight saving time transition, which wall-clock times do not reflect.
    review_values = [
        ("2019-03-05 12:00:00", 5),
        ("2019-03-05 11:59:59", 1),
        ("2019-03-04 12:00:00", 1),
    ]
    reviews = [{"date": time, "stars": stars} for time, stars in review_values]
    feed_rows = make_feed_line_rows(
        "review", *reviews, {}, received="2019-03-12 12:00:00"
    )
    result_df = run(streams.stream_daily_reviews, feed_lines=feed_rows)
    assert_same_rows(
        result_df, [(date(2019, 3, 5), 1, 1, 5.0), (date(2019, 3, 4), 0, 1, None)]
    )


def test_unknown_business_takes_precedence_over_unknown_user(run):
    statuses = {
        ("b0", "u"): "published",
        (None, None): "published",
        ("B0", "gone"): "unknown_business",
        (None, "u "): "unknown_user",
    }
    result_df = run(
        streams.stream_publish_checked_tips,
        business=businesses("", ()),
        user_table=[row("user_table", user_id="u")],
        tip=[
            row("tip", business_id=business, user_id=user)
            for business, user in statuses
        ],
    )
    expected = [(*ids, status) for ids, status in statuses.items()]
    assert_same_rows(result_df.select("business_id", "user_id", "status"), expected)


def test_merge_reports_all_eight_tables(run):
    feed_rows = make_feed_line_rows("tip", {}) + make_feed_line_rows(
        "review", {"review_id": "r"}
    )
    result_df = run(
        merging.merge_whole_delivery, feed_lines=feed_rows, review=[row("review")] * 3
    )
    counts = dict.fromkeys(TABLES, (0, 0)) | {"tip": (0, 1), "review": (3, 1)}
    assert_same_rows(result_df, [(name, *pair) for name, pair in counts.items()])


def test_preview_distinguishes_kept_filled_cleared_and_changed_values(run):
    feed_rows = make_feed_line_rows(
        "business", {"business_id": "b0", "name": "a", "state": "AZ"}
    )
    stored_rows = businesses("name city", ("A", "Mesa"))
    result_df = run(
        merging.preview_delivery_changes, business=stored_rows, feed_lines=feed_rows
    )
    expected = [("name", 0, 0, 0, 1), ("city", 0, 0, 1, 0), ("state", 0, 1, 0, 0)]
    modified_df = result_df.filter("table_name = 'business' AND kept = 0")
    assert_same_rows(modified_df.drop("table_name"), expected)


def test_document_round_trip_drops_only_orphans_and_null_elements(run):
    result_df = run(
        documents.restore_from_collections,
        business=businesses("", ()),
        business_category=[("b0", "Tea"), ("b0", "Tea"), ("b0", None), ("gone", "Tea")],
    )
    dropped_counts = dict.fromkeys(TABLES, 0) | {"business_category": 2}
    assert_same_rows(
        result_df, [(name, count, 0) for name, count in dropped_counts.items()]
    )


def test_longer_rule_is_redundant_unless_confidence_is_higher(run):
    baskets = ["ABC"] * 5 + ["AC", "A", "B", "B", "B", "C", "C", "C"] + [""] * 5
    result_df = run(mining.nonredundant_rules, **restaurants(Dallas=baskets)).filter(
        "consequent = 'C'"
    )
    expected = [("A", 6 / 7), ("B", 5 / 8), ("A|B", 1.0)]
    assert_same_rows(result_df.select("antecedent", "confidence"), expected)


def test_stored_category_names_are_grouped_without_trimming(run):
    result_df = run(
        analysis.category_state_rating_as_stored,
        business=businesses("stars review_count", (Decimal(4), 501), (Decimal(1), 500)),
        business_category=[("b0", "Tea"), ("b0", " Tea"), ("b1", "Tea")],
    )
    assert_same_rows(result_df, [("Tea", None, 4.0), (" Tea", None, 4.0)])


def test_value_rules_use_inclusive_bounds_and_skip_nulls(run):
    business_values = [
        (Decimal(5), 90.0, -180.0),
        (Decimal("4.25"), 90.5, 0.0),
        (None, None, None),
    ]
    signup_time = at("2015-06-01 12:00:00")
    result_df = run(
        quality.value_rule_failures,
        business=businesses("stars latitude longitude", *business_values),
        user_table=[
            row("user_table", user_id="u" * 22, member_since=signup_time, fans=0)
        ],
        user_elite=[("u" * 22, 2014), ("u" * 22, 2015), ("gone", 1990)],
        user_friend=[("a", "a"), ("a", "A"), ("a", None)],
        review=[row("review", user_id="u" * 22, review_date=signup_time, funny=-1)],
        tip=[row("tip", user_id="u" * 22, tip_date=at("2015-06-01 11:59:59"))],
    )
    expected = [
        ("business", "id_length", 3, 3),
        ("business", "on_the_globe", 2, 1),
        ("business", "stars_in_halves", 2, 1),
        ("user_table", "id_length", 1, 0),
        ("user_table", "counts_not_negative", 1, 0),
        ("user_elite", "after_sign_up", 2, 1),
        ("user_friend", "not_self", 2, 1),
        ("review", "counts_not_negative", 1, 1),
        ("review", "after_sign_up", 1, 0),
        ("tip", "after_sign_up", 1, 1),
    ]
    assert_same_rows(result_df.filter("checked_rows > 0"), expected)


def test_city_spelling_repairs_only_suggest_cleaner_variants(run):
    cities = [
        "Denver",
        " DENVER\t",
        "MESA",
        "MESA",
        "Mesa",
        "Québec",
        "Quebec",
        "quebec",
    ]
    cities += ["St. Paul", "St. Paul", "St Paul", "", " "]
    result_df = run(
        quality.city_spelling_repairs, business=businesses("city", *zip(cities))
    )
    expected = {" DENVER\t": "Denver", "MESA": "Mesa", "St Paul": "St. Paul"}
    assert_same_rows(result_df.select("city", "usual_spelling"), expected.items())


def test_postal_code_repairs_never_suggest_blank_or_malformed_cities(run):
    cities = {
        "1": ["", "", "", "Mesa"],
        "2": [*["MESA "] * 3, "Mesa"],
        "3": ["Mesa"] * 3,
    }
    cities["3"] += ["Tempe", None, *["\u00a0"] * 3]
    rows = businesses(
        "postal_code city", *((code, c) for code in cities for c in cities[code])
    )
    result_df = run(quality.postal_code_city_repairs, business=rows).drop("business_id")
    assert_same_rows(result_df, [("3", city, "Mesa", 3) for city in cities["3"][3:]])
