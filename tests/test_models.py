"""Tests for model accuracy on held-out data, data leakage and edge cases."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest

from mainstreet.models import recommender
from mainstreet.models.recommender import Recommender
from mainstreet.operators.skew import ROWS_PER_TASK_SETTING
from mainstreet.plans import predictions
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    row_multiset,
    make_df,
    row,
    session_settings,
    sql_rows,
    write_tables,
)

TRAIN_FILTER = "year(review_date) < 2018"


def error_ratio(actual, predicted, baseline):
    actual = np.array(actual, dtype=float)
    predicted = np.array(predicted)
    assert ((1 <= predicted) & (predicted <= 5)).all()
    return np.linalg.norm(actual - predicted) / np.linalg.norm(actual - baseline)


def mean_stars(data_dir):
    return sql_rows(data_dir, f"SELECT avg(stars) FROM review WHERE {TRAIN_FILTER}")[0][
        0
    ]


def test_text_model_beats_mean_baseline(spark, sample_dir):
    _, actual, predicted = zip(
        *predictions.predict_stars_from_text(spark, sample_dir).collect()
    )
    holdout_sql = f"SELECT stars FROM review WHERE NOT {TRAIN_FILTER} AND stars + length(review_text) >= 0"
    assert Counter(actual) == Counter(
        stars for (stars,) in sql_rows(sample_dir, holdout_sql)
    )
    assert error_ratio(actual, predicted, mean_stars(sample_dir)) < 0.9


def test_bias_model_beats_mean_baseline(spark, sample_dir):
    results = predictions.predict_user_ratings(spark, sample_dir).collect()
    holdout_sql = f"""SELECT user_id, business_id, avg(stars) FROM review
        WHERE NOT {TRAIN_FILTER} AND user_id || business_id || stars IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        [result[:3] for result in results], sql_rows(sample_dir, holdout_sql)
    )
    _, _, actual, predicted = zip(*results)
    assert error_ratio(actual, predicted, mean_stars(sample_dir)) < 0.97


def load_review_histories(data_dir, predicate):
    pairs_sql = f"SELECT user_id, business_id FROM review WHERE {predicate} AND user_id || business_id >= ''"
    histories = defaultdict(set)
    for user, business in sql_rows(data_dir, pairs_sql):
        histories[user].add(business)
    return histories


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_recommendations_are_unseen_complete_and_meet_min_hit_rate(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    train = load_review_histories(data_dir, TRAIN_FILTER)
    holdout = load_review_histories(data_dir, f"NOT {TRAIN_FILTER}")
    reviewer_counts = Counter(
        business for reviewed in train.values() for business in reviewed
    )
    popularity_ranking = sorted(
        reviewer_counts, key=lambda business: (-reviewer_counts[business], business)
    )
    recs_by_user = defaultdict(list)
    for rec in sorted(predictions.recommend_businesses(spark, data_dir).collect()):
        recs_by_user[rec.user_id].append(rec)
    assert recs_by_user.keys() <= train.keys()
    hits = baseline_hits = 0
    for user, reviewed in train.items():
        eligible = [
            business for business in popularity_ranking if business not in reviewed
        ]
        recommended = {rec.business_id for rec in recs_by_user[user]}
        scores = [rec.score for rec in recs_by_user[user]]
        assert len(recommended) == len(eligible[:10]) and recommended <= set(eligible)
        assert [rec.position for rec in recs_by_user[user]] == list(
            range(1, len(recommended) + 1)
        )
        assert scores == sorted(scores, reverse=True)
        hits += bool(recommended & holdout[user])
        baseline_hits += bool(set(eligible[:10]) & holdout[user])
    assert hits >= 0.9 * baseline_hits


def test_recommendations_reflect_user_history(spark, hot_key_paths):
    interactions = [
        (f"n{n}", business) for n in range(40) for business in ("north 1", "north 2")
    ]
    interactions += [
        (f"s{n}", business) for n in range(41) for business in ("south 1", "south 2")
    ]
    interactions += [("new north", "north 1"), ("new south", "south 1")]
    rows = [
        row("review", user_id=user, business_id=business)
        for user, business in interactions
    ]
    recs_df = (
        Recommender.fit(make_df(spark, "review", rows))
        .recommend(1)
        .filter("user_id LIKE 'new%'")
    )
    assert sorted(rec.business_id for rec in recs_df.collect()) == [
        "north 2",
        "south 2",
    ]


def test_recommendations_are_independent_of_task_size_partitioning_and_search_depth(
    spark,
):
    rng = random.Random(0)
    businesses = [f"b{n}" for n in range(60)]
    interactions = [("busy", business) for business in businesses[:45]]
    for user in range(120):
        start = rng.randrange(50)
        interactions += [
            (f"u{user}", business)
            for business in rng.sample(businesses[start : start + 10], 5)
        ]
    reviews_df = make_df(
        spark,
        "review",
        [row("review", user_id=u, business_id=b) for u, b in interactions],
    )
    model = Recommender.fit(reviews_df, smoothing=1)
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "7"}):
        repartitioned_model = Recommender.fit(reviews_df.repartition(5), smoothing=1)
    assert row_multiset(repartitioned_model.neighbours) == row_multiset(
        model.neighbours
    )
    assert_same_rows(
        repartitioned_model.recommend(3, depth=2),
        model.recommend(3, depth=len(businesses)),
    )


def test_candidates_are_pruned_before_lookup_in_long_neighbour_lists(
    spark, monkeypatch
):
    businesses = [f"b{n:03d}" for n in range(300)]
    reviewed = range(0, 300, 30)
    weights = {
        (s, (s + n) % 300): 0.1 / (n * n + s / 1_000)
        for s in reviewed
        for n in range(1, 60)
    }
    model = Recommender(
        make_df(
            spark,
            "user_id string, business_id string",
            [("u", businesses[s]) for s in reviewed],
        ),
        make_df(
            spark,
            "business_id string, popularity double, rank long, elsewhere double",
            [
                (business, 1 / 300, rank, 0.5)
                for rank, business in enumerate(businesses, 1)
            ],
        ),
        make_df(
            spark,
            "business_id string, neighbour string, pull double, place long",
            [
                (businesses[s], businesses[n], weight, (n - s) % 300)
                for (s, n), weight in weights.items()
            ],
        ),
    )
    original_materialize = recommender.materialize
    row_counts = Counter()

    def materialize_and_count(df, label):
        materialized_df = original_materialize(df, label)
        row_counts[label] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(recommender, "materialize", materialize_and_count)
    recs_df = model.recommend(3, depth=16)
    scores = {
        n: 0.5 / 290 + sum(weights.get((s, n), 0) for s in reviewed) / 10
        for n in range(300)
    }
    top_indices = sorted(
        set(scores).difference(reviewed), key=scores.get, reverse=True
    )[:3]
    assert_same_rows(
        recs_df,
        [("u", k, businesses[n], scores[n]) for k, n in enumerate(top_indices, 1)],
    )
    assert 0 < row_counts["lookups"] <= 5 * len(reviewed)


def test_held_out_reviews_do_not_affect_recommendations(spark, awkward_dir, tmp_path):
    reviews = awkward.tables()["review"]
    holdout_reviews = [
        (*prev[:2], curr[2], *prev[3:8], at("2018-01-01"))
        for prev, curr in pairwise(reviews)
    ]
    data_dirs = awkward_dir, write_tables(tmp_path, review=reviews + holdout_reviews)
    assert_same_rows(
        *(predictions.recommend_businesses(spark, data_dir) for data_dir in data_dirs)
    )


def test_elite_classifier_exceeds_min_auc(spark, sample_dir):
    results = predictions.predict_elite_users(spark, sample_dir).collect()
    holdout_sql = """SELECT user_id, EXISTS (FROM user_elite e WHERE e.user_id = u.user_id AND elite > 0)
        FROM user_table u WHERE coalesce(year(member_since), 2016) >= 2016"""
    assert_same_rows([user[:2] for user in results], sql_rows(sample_dir, holdout_sql))
    elite_scores = np.array([user.elite_score for user in results if user.is_elite])
    non_elite_scores = np.array(
        [user.elite_score for user in results if not user.is_elite]
    )
    assert (1 + np.sign(elite_scores[:, None] - non_elite_scores).mean()) / 2 > 0.7


def test_hourly_checkin_clusters_explain_over_half_of_variance(spark, sample_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    checkins_sql = "SELECT business_id, hour(checkin_date) FROM checkin WHERE COLUMNS(*) IS NOT NULL"
    for business, hour in sql_rows(sample_dir, checkins_sql):
        hourly_counts[business][hour] += 1
    results = predictions.checkin_rhythm_clusters(spark, sample_dir).collect()
    expected = [
        (b, int(n.sum()), int(n.argmax()))
        for b, n in hourly_counts.items()
        if n.sum() >= 20
    ]
    assert_same_rows([business[:3] for business in results], expected)
    shares = np.array(
        [
            hourly_counts[business.business_id] / business.checkin_count
            for business in results
        ]
    )
    labels = np.array([business.cluster for business in results])
    assert set(labels) == set(range(6))
    within_cluster_sse = sum(
        shares[labels == n].var(axis=0).sum() * (labels == n).sum() for n in range(6)
    )
    assert within_cluster_sse < shares.var(axis=0).sum() * len(shares) / 2


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory):
    """Write the edge-case tables with altered stars from 2018 on and altered elite labels for held-out users."""
    tables = awkward.tables()

    def is_held_out(cutoff_year, timestamp):
        return timestamp is None or timestamp.year >= cutoff_year

    tables["review"] = [
        (
            (*review[:3], Decimal(4), *review[4:])
            if review[3] and is_held_out(2018, review[8])
            else review
        )
        for review in tables["review"]
    ]
    tables["user_elite"] += [
        (u[0], 2018) for u in tables["user_table"] if is_held_out(2016, u[3])
    ]
    return write_tables(tmp_path_factory.mktemp("other-future"), **tables)


@pytest.mark.parametrize(
    ("query", "label"),
    [
        (predictions.predict_stars_from_text, "stars"),
        (predictions.predict_user_ratings, "actual_stars"),
        (predictions.predict_elite_users, "is_elite"),
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, awkward_dir, other_future_dir, query, label
):
    original_df, altered_df = (
        query(spark, data_dir).drop(label)
        for data_dir in (awkward_dir, other_future_dir)
    )
    assert None not in {result[-1] for result in original_df.collect()}
    assert_same_rows(original_df, altered_df)


MODELS = [
    predictions.predict_stars_from_text,
    predictions.predict_user_ratings,
    predictions.recommend_businesses,
    predictions.predict_elite_users,
    predictions.checkin_rhythm_clusters,
]


@pytest.mark.parametrize("query", MODELS)
def test_empty_input_returns_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(("years", "stars"), [((2019,), 3.0), ((2012, 2019), 5.0)])
def test_models_handle_zero_or_one_training_example(spark, tmp_path, years, stars):
    timestamps = [at(f"{year}-01-01 09:00") for year in years]
    data_dir = write_tables(
        tmp_path,
        review=[("r", "b", "u", Decimal(5), 0, 0, 0, "", ts) for ts in timestamps],
        user_table=[
            row("user_table", user_id=str(ts), member_since=ts) for ts in timestamps
        ],
        checkin=[("b", timestamps[0])] * 20,
    )
    assert (
        predictions.predict_stars_from_text(spark, data_dir).first().predicted_stars
        == stars
    )
    assert (
        predictions.predict_user_ratings(spark, data_dir).first().predicted_stars
        == stars
    )
    assert predictions.predict_elite_users(spark, data_dir).first().elite_score == 0.0
    assert predictions.checkin_rhythm_clusters(spark, data_dir).first() == (
        "b",
        20,
        9,
        0,
    )
