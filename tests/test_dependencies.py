"""Tests for functional dependency and key discovery against brute force, and for normalization."""

import math
import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from mainstreet.jobs.dependencies import normalize
from mainstreet.operators import dependencies, normal_form, profiling, text_codes
from mainstreet.operators.comparing import MismatchError
from mainstreet.operators.dependencies import Dependency, DependencySearch
from mainstreet.plans.dependencies import normal_form_decomposition
from mainstreet.schema import TABLES
from mainstreet.sources.store import Store
from tests.support import row_multiset, make_df, metric_totals

COLUMN_NAMES = "abcdef"


def determines(rows, lhs, rhs):
    seen = {}
    pairs = (
        (tuple(r[COLUMN_NAMES.index(c)] for c in lhs), r[COLUMN_NAMES.index(rhs)])
        for r in rows
    )
    return all(seen.setdefault(key, value) == value for key, value in pairs)


def minimal_sets(names, predicate):
    result = []
    for size in range(1, len(names) + 1):
        for columns in combinations(sorted(names), size):
            if not any(set(subset) <= set(columns) for subset in result) and predicate(
                columns
            ):
                result.append(columns)
    return sorted(result)


def brute_force_dependencies(rows, names=COLUMN_NAMES):
    return sorted(
        Dependency(lhs, rhs)
        for rhs in names
        for lhs in minimal_sets(
            set(names) - {rhs}, lambda lhs: determines(rows, lhs, rhs)
        )
    )


def brute_force_keys(rows, names=COLUMN_NAMES):
    return minimal_sets(
        names, lambda lhs: all(determines(rows, lhs, rhs) for rhs in names)
    )


def random_rows(seed, count):
    """Generate rows where (a, b) determines d, and d determines e except in one row."""
    choice = random.Random(seed).choice
    samples = [
        map(choice, (range(3), range(3), [0, None], range(40))) for _ in range(count)
    ]
    rows = [(a, b, c, (a + b) % 3, (a + b) % 3 or None, f) for a, b, c, f in samples]
    return rows + rows[:3] + [(*rows[0][:4], 7, 99)]


@pytest.mark.parametrize(("seed", "count"), [(1, 4), (2, 15), (3, 150)])
def test_search_matches_brute_force_across_screening_stages(
    spark, monkeypatch, seed, count
):
    monkeypatch.setattr(dependencies, "SCREEN_ROWS", 8)
    monkeypatch.setattr(dependencies, "LARGE_TABLE_ROWS", 50)
    rows = random_rows(seed, count)
    search = DependencySearch(
        make_df(spark, ", ".join(f"{name} int" for name in COLUMN_NAMES), rows)
    )
    expected = brute_force_dependencies(rows)
    assert search.minimal(max_lhs=None) == expected
    assert search.minimal(max_lhs=2) == [dep for dep in expected if len(dep.lhs) <= 2]
    assert search.keys(max_size=None) == brute_force_keys(rows)


def test_ignoring_null_dependents_finds_more_pairs(spark):
    rows = [
        (1, "x", "p", 10, "u", "k"),
        (2, "x", "q", 20, "u", "k"),
        (3, "y", "p", 20, "v", "k"),
        (4, "y", "q", 30, "v", "k"),
        (5, "y", "q", 30, None, "k"),
    ]
    df = make_df(spark, "id int, a string, b string, c int, n string, k string", rows)
    result = DependencySearch(df).pairs_ignoring_nulls()
    assert sum(result.values()) == 7
    lenient = [
        ("".join(lhs), rhs) for (lhs, rhs), strict in result.items() if not strict
    ]
    assert lenient == [("ab", "n"), ("ac", "n"), ("ak", "n"), ("bc", "n")]


def test_values_compare_by_type_with_special_column_names(spark):
    rows = [
        (None, 0.0),
        (None, -0.0),
        ("None", math.nan),
        ("None", math.nan),
        ("", None),
    ]
    df = make_df(spark, "`lhs.a b` string, `count` double", rows)
    expected = [(("count",), "lhs.a b"), (("lhs.a b",), "count")]
    assert DependencySearch(df).minimal() == expected
    assert all(
        result.holds for result in profiling.check_unary_dependencies(df).collect()
    )
    assert profiling.compute_dependency_errors(df).select(
        "rows_to_remove"
    ).collect() == [(0,), (0,)]
    duplicates = {row.value for row in profiling.find_duplicate_values(df).collect()}
    assert duplicates == {None, "None", "0.0", "NaN"}


def test_inclusion_coverage_handles_more_than_64_columns(spark):
    schema = ", ".join(f"c{n} string" for n in range(70))
    rows = [tuple(str(n % 65) for n in range(70)), ("only here", *[None] * 69)]
    coverage_df = profiling.compute_inclusion_coverage(
        {"t": make_df(spark, schema, rows)}
    )
    assert coverage_df.count() == 10
    assert ("t.c0", "t.c65", 2, 1, 0.5, False) in row_multiset(coverage_df)
    assert ("t.c65", "t.c0", 1, 1, 1.0, True) in row_multiset(coverage_df)


def rejoin_decomposition(rows, part):
    joined = [dict(zip(COLUMN_NAMES, r)) for r in rows]
    joined = [
        dict(v) for v in {frozenset((c, r[c]) for c in part.columns) for r in joined}
    ]
    for lookup in part.lookups:
        joined = [
            left | right
            for left in joined
            for right in rejoin_decomposition(rows, lookup)
            if all(left[column] == right[column] for column in lookup.key)
        ]
    return joined


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 2)] * len(COLUMN_NAMES)), min_size=1, max_size=10
    )
)
def test_decomposition_is_lossless_and_in_third_normal_form(rows):
    root = normal_form.decompose(
        frozenset(COLUMN_NAMES), brute_force_dependencies(rows)
    )
    for part in root.walk():
        keys = brute_force_keys(rows, part.columns)
        assert tuple(sorted(part.key)) in keys
        for lhs, rhs in brute_force_dependencies(rows, part.columns):
            assert lhs in keys or any(rhs in key for key in keys)
    restored = [
        tuple(row[name] for name in COLUMN_NAMES)
        for row in rejoin_decomposition(rows, root)
    ]
    assert sorted(restored) == sorted(set(rows))


DEPENDENCY = st.lists(
    st.sampled_from(COLUMN_NAMES), min_size=2, max_size=3, unique=True
).map(lambda names: Dependency(tuple(sorted(names[1:])), names[0]))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(DEPENDENCY, max_size=7))
def test_implied_dependencies_do_not_violate_third_normal_form(input_dependencies):
    def closure(columns):
        return normal_form.compute_closure(frozenset(columns), input_dependencies)

    def get_joined_columns(part):
        columns = part.columns
        for lookup in part.lookups:
            assert lookup.key <= columns and get_joined_columns(lookup) <= closure(
                lookup.key
            )
            columns |= get_joined_columns(lookup)
        return columns

    root = normal_form.decompose(frozenset(COLUMN_NAMES), input_dependencies)
    assert get_joined_columns(root) == set(COLUMN_NAMES)
    for part in root.walk():
        assert part.key <= part.columns <= closure(part.key)
        keys = minimal_sets(part.columns, lambda lhs: part.columns <= closure(lhs))
        for rhs in part.columns.difference(*keys):
            determinants = minimal_sets(
                part.columns - {rhs}, lambda lhs: rhs in closure(lhs)
            )
            assert set(determinants) <= set(keys)


@pytest.fixture
def addresses(spark, tmp_path):
    locations = [
        ("1", "Mesa", "AZ"),
        ("2", "Mesa", "AZ"),
        ("3", "Tempe", "AZ"),
        (None, None, "NV"),
    ]
    rows = [(shop_id, *locations[shop_id % 4]) for shop_id in (*range(8), 0, 0)]
    store = Store(spark, str(tmp_path / "input"))
    store.table("shop").create(
        make_df(spark, "id int, zip string, city string, state string", rows)
    )
    return store


def test_normalize_writes_parts_and_counts_duplicates(addresses, store):
    parts_df = normalize(addresses, ["shop"], store)
    assert row_multiset(
        parts_df.select("part_columns", "key_columns", "row_count")
    ) == row_multiset(
        [
            (["id", "zip"], ["id"], 8),
            (["city", "zip"], ["zip"], 4),
            (["city", "state"], ["city"], 3),
        ]
    )
    assert store.read("shop").filter("id = 0").first().row_copies == 3


def test_normalize_splits_on_three_column_determinant(spark, tmp_path, store):
    bits = [(n & 1, n >> 1 & 1, n >> 2 & 1) for n in range(16)]
    rows = [(n, a, b, c, int(a + b + c > 1)) for n, (a, b, c) in enumerate(bits)]
    input_store = Store(spark, f"{tmp_path}/input")
    input_store.table("votes").create(
        make_df(spark, "id int, a int, b int, c int, d int", rows)
    )
    parts_df = normalize(input_store, ["votes"], store).select(
        "part_columns", "key_columns"
    )
    assert row_multiset(parts_df) == row_multiset(
        [([*"abc", "id"], ["id"]), ([*"abcd"], [*"abc"])]
    )


def test_text_encoding_falls_back_on_hash_collision(spark, monkeypatch):
    rows = [("ab", 1), ("cd", 2), ("", 3), (None, 4), ("ab", 1)]
    df = make_df(spark, "`a b` string, n int", rows)
    assert text_codes.encode_text_columns(df).dtypes == [
        ("a b", "bigint"),
        ("n", "int"),
    ]
    monkeypatch.setattr(text_codes, "TEXT_CODES", (length, *text_codes.TEXT_CODES[1:]))
    assert text_codes.encode_text_columns(df).dtypes == [
        ("a b", "binary"),
        ("n", "int"),
    ]
    assert len(DependencySearch(text_codes.encode_text_columns(df)).minimal()) == 2


@pytest.mark.parametrize(
    "rows",
    [
        [("ab", "x", 1), ("cd", "x", 2), ("cd", "yy", 2)],
        [("k", "ab", 1), ("k", "cd", 1), ("kk", "e", 2)],
        [("k", "ab", 1), ("k", "cd", 2), ("kk", "e", 2), ("kk", "fff", 2)],
    ],
    ids=[
        "false refutation",
        "false survivor",
        "refutation that seems to reach further",
    ],
)
def test_deferred_verification_catches_hash_collision_errors(spark, monkeypatch, rows):
    monkeypatch.setattr(text_codes, "TEXT_CODES", (length, *text_codes.TEXT_CODES[1:]))
    df = make_df(spark, "a string, b string, c int", rows)
    encoded_rows = [(len(a), len(b), c) for a, b, c in rows]
    assert brute_force_dependencies(encoded_rows, "abc") != brute_force_dependencies(
        rows, "abc"
    )
    assert DependencySearch(df).minimal() == brute_force_dependencies(rows, "abc")
    assert DependencySearch(df).keys(None) == brute_force_keys(rows, "abc")


def test_verifies_only_strings_that_affect_the_result(spark, monkeypatch):
    checked_dfs = []
    prefilter = text_codes.bloom.prefilter

    def prefilter_spy(*args):
        checked_dfs.append(prefilter(*args))
        return checked_dfs[-1]

    monkeypatch.setattr(text_codes.bloom, "prefilter", prefilter_spy)
    # Every string is duplicated, but only the numeric column n depends on another column.
    df = spark.range(3_000).selectExpr(
        "'a' || id % 1000 AS a",
        "'b' || id DIV 2 AS b",
        "id % 10 AS n",
        "explode(array(1, 2)) AS c",
    )
    result = DependencySearch(df).minimal(max_lhs=1)
    assert result == [(("a",), "n")]
    assert sum(checked_df.count() for checked_df in checked_dfs) < 100


def test_lossy_decomposition_raises_mismatch_error(addresses, store, monkeypatch):
    invalid_dependencies = [Dependency(("state",), "city")]
    monkeypatch.setattr(
        DependencySearch, "minimal", lambda *_, **__: invalid_dependencies
    )
    with pytest.raises(MismatchError, match="invented_rows=[1-9]"):
        normalize(addresses, ["shop"], store)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_decomposition_covers_all_columns_of_every_table(spark, request, tables):
    covered = {name: set() for name in TABLES}
    for part in normal_form_decomposition(
        spark, request.getfixturevalue(tables)
    ).collect():
        covered[part.table_name].update(part.part_columns.split("|"))
    assert covered == {name: set(schema.names) for name, schema in TABLES.items()}


def test_part_deduplication_shuffles_only_candidate_duplicates(spark, hot_key_paths):
    rows = [(n, f"text {n}") for n in [*range(5_000), 7, 7, 8]] + [(None, None)] * 2
    part = normal_form.Part(frozenset("ab"), frozenset("a"))
    result_df = normal_form.get_distinct_part_rows(
        make_df(spark, "a int, b string", rows), part, count_copies=True
    )
    assert row_multiset(result_df) == row_multiset(
        (*row, count) for row, count in row_multiset(rows).items()
    )
    assert metric_totals(result_df)["shuffled"] < 250


def test_rows_with_singleton_values_are_excluded_from_groupings_on_that_column(spark):
    rows = [(n, n % 3, n % 5) for n in range(5_000)] + [
        (0, 0, 1),
        (None, 1, 1),
        (None, 2, 1),
    ]
    df, a, b, c = make_df(spark, "a int, b int, c int", rows), *map(frozenset, "abc")
    probes = {a: b | c, a | b: c, a | c: b}
    singletons = dependencies.SingletonValues(df, len(rows))
    result_df = dependencies.ProbedRows.of(df, probes, singletons).variation()
    assert row_multiset(result_df.select("lhs", "varying")) == row_multiset(
        [(1, 4), (1, 2), (3, 4), (5, 2)]
    )
    assert metric_totals(result_df)["shuffled"] < 250
