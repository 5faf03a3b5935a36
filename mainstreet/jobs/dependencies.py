"""Discover functional dependencies in a store's tables and use them for normalization.

Schemas are inferred from the files, so any Parquet table is supported. Tables are analyzed in
parallel. Column lists in the results are arrays in ascending order.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, DataType

from mainstreet.frames import parallel_map, create_local_df
from mainstreet.operators import normal_form
from mainstreet.operators.comparing import MismatchError
from mainstreet.operators.dependencies import DependencySearch
from mainstreet.operators.profiling import profile_duplicates_and_nulls
from mainstreet.schema import BIGINT, TEXT, columns
from mainstreet.sources.store import Store

_COLUMN_NAMES_TYPE = ArrayType(TEXT)
_FLAG_TYPE = BooleanType()


def _build_report(
    store: Store,
    tables: Iterable[str],
    process_table: Callable[[str, DataFrame], Iterable[Sequence]],
    **column_types: DataType,
) -> DataFrame:
    results_by_table = parallel_map(
        store.spark, lambda name: process_table(name, store.discover(name)), tables
    )
    rows = [
        (table, *result)
        for table, results in results_by_table.items()
        for result in results
    ]
    return create_local_df(store.spark, rows, columns(table_name=TEXT, **column_types))


def find_minimal_dependencies(
    store: Store, tables: Iterable[str], max_lhs: int | None = 2
) -> DataFrame:
    """Return minimal dependencies with up to ``max_lhs`` determinant columns (no limit if None)."""

    def analyze_table(_name: str, df: DataFrame) -> list:
        return DependencySearch(df).minimal(max_lhs)

    return _build_report(store, tables, analyze_table, lhs=_COLUMN_NAMES_TYPE, rhs=TEXT)


def find_dependencies_ignoring_nulls(store: Store, tables: Iterable[str]) -> DataFrame:
    """Return each table's two-column dependencies, ignoring nulls in the dependent column."""

    def analyze_table(_name: str, df: DataFrame) -> list:
        dependencies = DependencySearch(df).pairs_ignoring_nulls()
        return [
            (*dependency, holds_with_nulls)
            for dependency, holds_with_nulls in dependencies.items()
        ]

    return _build_report(
        store,
        tables,
        analyze_table,
        lhs=_COLUMN_NAMES_TYPE,
        rhs=TEXT,
        holds_with_nulls=_FLAG_TYPE,
    )


def find_candidate_keys(
    store: Store, tables: Iterable[str], max_size: int | None = 2
) -> DataFrame:
    """Return each table's candidate keys, ignoring duplicate rows (counted in ``copy_rows``)."""

    def analyze_table(_name: str, df: DataFrame) -> list:
        keys = DependencySearch(df).keys(max_size)
        if not keys:
            return []
        duplicate_count, nullable_columns = profile_duplicates_and_nulls(df)
        return [
            (key, not nullable_columns.isdisjoint(key), duplicate_count) for key in keys
        ]

    return _build_report(
        store,
        tables,
        analyze_table,
        key_columns=_COLUMN_NAMES_TYPE,
        has_nulls=_FLAG_TYPE,
        copy_rows=BIGINT,
    )


def normalize(store: Store, tables: Iterable[str], output: Store) -> DataFrame:
    """Write each table in third normal form and verify that the decomposition is lossless.

    The decomposition uses all dependencies that hold in the data, regardless of determinant size.
    The main part keeps the table's name, and the others are named ``TABLE_1`` and so on. Returns
    one row per part. Raises ``MismatchError`` if joining the parts yields missing or spurious rows.
    """

    def normalize_table(table: str, df: DataFrame) -> list:
        dependencies = DependencySearch(df).minimal(max_lhs=None)
        main_part = normal_form.decompose(frozenset(df.columns), dependencies)
        part_names = {
            part: f"{table}_{i}" if i else table
            for i, part in enumerate(main_part.walk())
        }

        def write_part(part: normal_form.Part) -> DataFrame:
            part_df = normal_form.get_distinct_part_rows(
                df, part, count_copies=part is main_part
            )
            target = output.table(part_names[part], part_df.schema.toNullable())
            target.create(part_df)
            return target.read()

        part_dfs = parallel_map(store.spark, write_part, part_names)
        errors = normal_form.count_join_errors(
            df, normal_form.reconstruct_table(main_part, part_dfs.get)
        ).first()
        if any(errors):
            raise MismatchError(f"the parts of {table} do not join back: {errors}")
        return [
            (
                name,
                sorted(part.columns),
                sorted(part.key),
                part_dfs[part].count(),
                *errors,
            )
            for part, name in part_names.items()
        ]

    return _build_report(
        store,
        tables,
        normalize_table,
        part_name=TEXT,
        part_columns=_COLUMN_NAMES_TYPE,
        key_columns=_COLUMN_NAMES_TYPE,
        row_count=BIGINT,
        lost_rows=BIGINT,
        invented_rows=BIGINT,
    )
