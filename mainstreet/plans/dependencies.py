"""Queries that discover functional dependencies, inclusion dependencies and candidate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from mainstreet.frames import union_all
from mainstreet.functions.arrays import SEPARATOR, join_sorted
from mainstreet.jobs import dependencies
from mainstreet.operators import profiling
from mainstreet.plans._workspace import create_empty_store, read_table
from mainstreet.schema import TABLES
from mainstreet.sources.store import Store

# Functional dependencies expected of clean addresses, as (determinant columns, dependent column).
ADDRESS_DEPENDENCIES = (
    (("postal_code",), "city"),
    (("postal_code",), "state"),
    (("city",), "state"),
    (("name", "postal_code"), "city"),
)


def _format_array_columns(report_df: DataFrame, *lists: str) -> DataFrame:
    return report_df.withColumns({name: join_sorted(name) for name in lists})


def repeated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate values in each review column."""
    return profiling.find_duplicate_values(read_table(spark, data_dir, "review"))


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of businesses that violate an expected address dependency."""
    business_df = read_table(spark, data_dir, "business")

    def find_violations(lhs: tuple[str, ...], rhs: str) -> DataFrame:
        lhs_1, lhs_2 = (*lhs, "NULL")[:2]
        return profiling.violating_groups(business_df, lhs, rhs).selectExpr(
            f"'{SEPARATOR.join(lhs)}' AS lhs",
            f"'{rhs}' AS rhs",
            f"string({lhs_1}) AS lhs_1",
            f"string({lhs_2}) AS lhs_2",
            "row_count",
            "value_count",
            "non_null_value_count",
        )

    return union_all(find_violations(lhs, rhs) for lhs, rhs in ADDRESS_DEPENDENCIES)


def unary_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each ordered pair of review columns for a functional dependency."""
    return profiling.check_unary_dependencies(Store(spark, data_dir).discover("review"))


def near_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows to remove for a dependency to hold, per ordered pair of business columns."""
    return profiling.compute_dependency_errors(read_table(spark, data_dir, "business"))


def discover_schema_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all minimal dependencies with one or two determinant columns in the eight tables."""
    return _format_array_columns(
        dependencies.find_minimal_dependencies(Store(spark, data_dir), TABLES), "lhs"
    )


def binary_dependencies_ignoring_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-column dependencies in the four wide tables, ignoring null dependent values."""
    wide_tables = ["business", "user_table", "review", "tip"]
    dependencies_df = dependencies.find_dependencies_ignoring_nulls(
        Store(spark, data_dir), wide_tables
    )
    return _format_array_columns(dependencies_df, "lhs")


def minimal_dependencies_any_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all minimal dependencies in the business and tip tables, for any determinant size."""
    store = Store(spark, data_dir)
    dependencies_df = dependencies.find_minimal_dependencies(
        store, ["business", "tip"], max_lhs=None
    )
    report_df = dependencies_df.select(
        "table_name", "lhs", size("lhs").alias("lhs_size"), "rhs"
    )
    return _format_array_columns(report_df, "lhs")


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's one- and two-column candidate keys, ignoring exact duplicate rows."""
    return _format_array_columns(
        dependencies.find_candidate_keys(Store(spark, data_dir), TABLES), "key_columns"
    )


def inclusion_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inclusion coverage between string columns to find likely foreign keys."""
    return profiling.compute_inclusion_coverage(
        {name: read_table(spark, data_dir, name) for name in TABLES}
    )


def normal_form_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight tables in third normal form and report the verified lossless decomposition."""
    decomposition_df = dependencies.normalize(
        Store(spark, data_dir), TABLES, create_empty_store(spark)
    )
    return _format_array_columns(decomposition_df, "part_columns", "key_columns")
