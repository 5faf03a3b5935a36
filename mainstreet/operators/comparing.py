"""Table comparisons that ignore row order and take duplicate rows into account."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)

from mainstreet.frames import union_with_label
from mainstreet.functions.aggregates import sum_or_zero
from mainstreet.functions.text import quoted
from mainstreet.operators import bloom


class MismatchError(RuntimeError):
    """Raised when two tables that must contain the same rows differ."""


def count_rows_per_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per ``key`` value across all tables, with one count column per table."""
    union_df = union_with_label(
        {name: df.select(key) for name, df in tables.items()}, "_table"
    )
    counts = (count_if(col("_table") == name).alias(name) for name in tables)
    return union_df.groupBy(key).agg(*counts)


def compute_row_totals(df: DataFrame, added_df: DataFrame | None = None) -> DataFrame:
    """Return a single row with the table's ``row_count`` and ``distinct_row_count``.

    Given ``added_df``, the same pass counts the distinct rows of both as ``distinct_with_added``.
    """
    combined_df = df.withColumn("_own", lit(True))
    totals = [sum_or_zero("_copies").alias("row_count")]
    totals.append(count_if(col("_copies") > 0).alias("distinct_row_count"))
    if added_df is not None:
        combined_df = combined_df.unionByName(added_df, allowMissingColumns=True)
        totals.append(F.count("*").alias("distinct_with_added"))
    counts_df = combined_df.groupBy(*map(quoted, df.columns)).agg(
        F.count("_own").alias("_copies")
    )
    return counts_df.agg(*totals)


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ, with ``surplus`` as left count minus right."""
    signed_df = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    diff_df = signed_df.groupBy(*map(quoted, left.columns)).agg(
        F.sum("_sign").alias("surplus")
    )
    return diff_df.filter("surplus != 0")


def summarize_differences(diff_df: DataFrame) -> DataFrame:
    """Total ``surplus`` in one row: positive as ``lost_rows``, negative as ``invented_rows``."""
    return diff_df.selectExpr(
        "zeroifnull(sum(greatest(surplus, 0))) AS lost_rows",
        "zeroifnull(sum(greatest(-surplus, 0))) AS invented_rows",
    )


def count_column_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Compare the non-key columns of ``old`` and ``new`` rows matched on the unique ``key``.

    Returns ``kept``, ``filled``, ``cleared`` and ``changed`` counts for each ``column_name``.
    """

    def count_changes(name: str) -> Column:
        old_column = f"old.{quoted(name)}"
        new_column = f"new.{quoted(name)}"
        return struct(
            lit(name).alias("column_name"),
            expr(f"count_if({old_column} <=> {new_column}) AS kept"),
            expr(
                f"count_if({old_column} IS NULL AND {new_column} IS NOT NULL) AS filled"
            ),
            expr(
                f"count_if({old_column} IS NOT NULL AND {new_column} IS NULL) AS cleared"
            ),
            expr(f"count_if({old_column} != {new_column}) AS changed"),
        )

    counts = array(*map(count_changes, old.drop(key).columns)).alias("outcomes")
    return (
        old.alias("old")
        .join(new.alias("new"), key)
        .agg(counts)
        .select(inline("outcomes"))
    )


def verify_copy(original: DataFrame, copy: DataFrame) -> None:
    """Raise ``MismatchError`` unless ``copy`` has the original's row count and checksum.

    Reads each table once and shuffles only aggregates. The copy may have extra columns.
    """
    columns = [quoted(name) for name in original.columns]
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    digest = (
        xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)").alias("digest")
    )
    digest_dfs = {"original": original.select(digest), "copy": copy.select(digest)}
    totals_df = (
        union_with_label(digest_dfs, "side")
        .groupBy("side")
        .agg(F.count("*"), F.sum("digest"))
    )
    totals = {side: (count, checksum) for side, count, checksum in totals_df.collect()}
    if totals.get("original") != totals.get("copy"):
        raise MismatchError(
            f"the copy differs from its original; (rows, checksum): {totals}"
        )


def verify_absent(
    df: DataFrame,
    excluded_df: DataFrame,
    location: str,
    stats: bloom.ScanStats | None = None,
) -> None:
    """Raise ``MismatchError`` naming ``location`` if any row of ``df`` matches ``excluded_df``.

    ``excluded_df`` must be materialized. Given ``stats`` from a scan of ``df`` for those keys,
    ``df`` is read again only to report a matching row.
    """
    first_match = bloom.semi_join(df, excluded_df, excluded_df.columns, stats).first()
    if first_match:
        raise MismatchError(f"{location} still names {first_match}")
