"""Exact profiling of any table. Columns come from its schema; null is treated as a normal value."""

from collections.abc import Mapping, Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

from mainstreet.frames import (
    create_local_df,
    compute_task_count,
    union_all,
    estimate_uncompressed_bytes,
)
from mainstreet.functions.text import quoted
from mainstreet.operators.dependencies import (
    ProbedRows,
    to_bitmask,
    rename_columns_by_position,
    only,
)
from mainstreet.operators.text_codes import encode_text_columns
from mainstreet.schema import BIGINT, TEXT, columns

_BITS_PER_WORD = 63


def find_duplicate_values(df: DataFrame) -> DataFrame:
    """Return ``(column_name, value, row_count)`` for the duplicated values in each column."""

    def cast_to_string_sql(field) -> str:
        # Adding zero normalizes -0.0 to 0.0; they are equal but cast to different strings.
        add_zero = " + 0" if isinstance(field.dataType, DoubleType | FloatType) else ""
        return f"string({quoted(field.name)}{add_zero}) AS {quoted(field.name)}"

    return (
        df.selectExpr(*map(cast_to_string_sql, df.schema))
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def violating_groups(df: DataFrame, lhs: Sequence[str], rhs: str) -> DataFrame:
    """Return the ``lhs`` values that map to more than one ``rhs`` value.

    Each group includes its ``row_count``, ``value_count`` and ``non_null_value_count``.
    """
    group_keys = [quoted(name) for name in lhs]
    return (
        df.groupBy(*group_keys, quoted(rhs))
        .agg(count("*").alias("_rows"))
        .groupBy(*group_keys)
        .agg(
            F.sum("_rows").alias("row_count"),
            count("*").alias("value_count"),
            count(quoted(rhs)).alias("non_null_value_count"),
        )
        .filter("value_count > 1")
    )


def _build_column_pairs(df: DataFrame) -> DataFrame:
    """Return names and bitmasks for all ordered pairs of distinct columns; empty if ``df`` is."""
    names = [] if df.isEmpty() else df.columns
    pairs = [
        (a, b, to_bitmask([a], names), to_bitmask([b], names))
        for a, b in permutations(names, 2)
    ]
    schema = columns(lhs=TEXT, rhs=TEXT, lhs_bit=BIGINT, rhs_bit=BIGINT)
    return create_local_df(df.sparkSession, pairs, schema)


def check_unary_dependencies(df: DataFrame) -> DataFrame:
    """Check whether ``lhs`` determines ``rhs`` for each column pair and count violating groups."""
    names = frozenset(df.columns)
    probes = {frozenset([name]): names - {name} for name in names}
    explode_bits_sql = f"explode(transform(sequence(0, {len(names) - 1}), place -> shiftleft(1L, place)))"
    violations = (
        ProbedRows.of(encode_text_columns(df), probes)
        .without_lone_rows()
        .variation()
        .selectExpr("lhs AS lhs_bit", "varying", f"{explode_bits_sql} AS rhs_bit")
        .filter("varying & rhs_bit != 0")
        .groupBy("lhs_bit", "rhs_bit")
        .count()
    )
    results = _build_column_pairs(df).join(violations, ["lhs_bit", "rhs_bit"], "left")
    return results.selectExpr(
        "lhs", "rhs", "zeroifnull(count) AS violating_groups", "count IS NULL AS holds"
    )


def _value_counts(df: DataFrame, column_masks: Sequence[int]) -> DataFrame:
    """Return the ``count`` of each value combination per column set (the bitmask ``bits``).

    Values are in c0, c1, ..., with nulls for columns outside the set. In both aggregation stages
    each task handles a bounded share of the input, so a frequent value produces only one
    intermediate row per task.
    """
    spark = df.sparkSession
    positional_df = rename_columns_by_position(df)
    min_tasks = compute_task_count(
        spark, len(column_masks) * estimate_uncompressed_bytes(df)
    )
    num_tasks = max(min_tasks, spark.sparkContext.defaultParallelism)
    group_keys = ["bits", *positional_df.columns]

    def hash_partition(input_df: DataFrame, *hash_cols: Column | str) -> DataFrame:
        task_id = pmod(xxhash64(*hash_cols), lit(num_tasks)).cast("int")
        return input_df.withColumn("task", task_id).repartitionById(num_tasks, "task")

    # Including the task in the grouping keys aggregates each partition without another shuffle.
    partial_counts = (
        hash_partition(positional_df, spark_partition_id(), "*")
        .withColumn("bits", explode(lit(list(column_masks)).cast("array<bigint>")))
        .selectExpr("task", "bits", *only("bits", len(df.columns), "c"))
        .groupBy("task", *group_keys)
        .count()
    )
    totals = (
        hash_partition(partial_counts, *group_keys)
        .groupBy("task", *group_keys)
        .agg(F.sum("count").alias("count"))
    )
    return totals.drop("task")


def compute_dependency_errors(df: DataFrame) -> DataFrame:
    """Compute the minimum ``rows_to_remove`` for ``lhs`` to determine ``rhs``, per column pair.

    ``error_share`` is that count as a fraction of the table: the g3 measure of Kivinen and Mannila
    (1995). Value pairs are counted once per column pair and reused for both directions. Each
    ``lhs`` value retains one row plus the duplicates of its most frequent pair, so pairs that occur
    only once can be filtered out.
    """
    names = df.columns
    value_cols = rename_columns_by_position(df).columns
    column_masks = [
        to_bitmask(subset, names)
        for size in (1, 2)
        for subset in combinations(names, size)
    ]
    # A single-column set has an ``rhs_bit`` of 0, and all its values form one group.
    group_exprs = only("IF(bits = lhs_bit, 0L, lhs_bit)", len(names), "c")
    retained_counts = (
        _value_counts(df, column_masks)
        .filter("count > 1 OR bit_count(bits) = 1")
        .selectExpr("*", "explode(array(bits & -bits, bits & (bits - 1))) AS lhs_bit")
        .filter("lhs_bit != 0")
        .selectExpr("lhs_bit", "bits - lhs_bit AS rhs_bit", "count", *group_exprs)
        .groupBy("lhs_bit", "rhs_bit", *value_cols)
        .agg(
            expr("IF(rhs_bit = 0, count(*), max(count) - 1) AS kept"),
            expr("IF(rhs_bit = 0, sum(count), 0) AS total"),
        )
        .groupBy("lhs_bit", col("rhs_bit").alias("counted_bit"))
        .agg(F.sum("kept").alias("kept"), F.sum("total").alias("total"))
    )
    return (
        _build_column_pairs(df)
        .join(retained_counts, "lhs_bit")
        .filter("counted_bit IN (0, rhs_bit)")
        .groupBy("lhs", "rhs")
        .agg(
            expr("sum(total - kept) AS rows_to_remove"),
            expr("sum(total - kept) / sum(total) AS error_share"),
        )
    )


def profile_duplicates_and_nulls(df: DataFrame) -> tuple[int, set[str]]:
    """Return the duplicate row count (excluding first occurrences) and the columns with nulls."""
    positional_df = rename_columns_by_position(df)
    has_null_exprs = (f"bool_or({name} IS NULL)" for name in positional_df.columns)
    row_counts = positional_df.groupBy(*positional_df.columns).count()
    duplicate_count, *null_flags = row_counts.selectExpr(
        "zeroifnull(sum(count - 1))", *has_null_exprs
    ).first()
    return duplicate_count, {
        name for name, has_null in zip(df.columns, null_flags) if has_null
    }


def compute_inclusion_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the fraction of each text column's distinct values found in each other text column.

    A ``child`` whose ``coverage`` in a ``parent`` is near 1 is likely a foreign key. One shuffle
    finds the set of columns containing each value. Values with the same set are then counted
    together, so column pairs are generated per set rather than per value.
    """
    text_columns = [
        (t, f.name) for t, df in tables.items() for f in df.schema if f.dataType == TEXT
    ]
    if not text_columns:
        raise ValueError("the tables have no text column")
    word_indices = range(-(-len(text_columns) // _BITS_PER_WORD))

    def unpivot_text_columns(table: str) -> DataFrame:
        stack_args = [
            f"{index}, {quoted(name)}"
            for index, (t, name) in enumerate(text_columns)
            if t == table
        ]
        return tables[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, value)"
        )

    word_sql = f"place DIV {_BITS_PER_WORD}"
    bit_sql = f"place % {_BITS_PER_WORD}"
    bitmask_sql = ", ".join(
        f"bit_or(IF({word_sql} = {w}, shiftleft(1L, {bit_sql}), 0))"
        for w in word_indices
    )
    column_indices_sql = f"filter(sequence(0, {len(text_columns) - 1}), place -> getbit(bits[{word_sql}], {bit_sql}) = 1)"
    overlap_counts = (
        union_all(map(unpivot_text_columns, dict(text_columns)))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .agg(expr(f"array({bitmask_sql}) AS bits"))
        .groupBy("bits")
        .count()
        .selectExpr("*", f"explode({column_indices_sql}) AS child")
        .selectExpr("*", f"explode({column_indices_sql}) AS parent")
        .groupBy("child", "parent")
        .agg(F.sum("count").alias("shared_values"))
    )
    qualified_names = lit([f"{table}.{name}" for table, name in text_columns])
    # A column's largest overlap is with itself, so the maximum is its distinct count.
    return (
        overlap_counts.selectExpr(
            "*", "max(shared_values) OVER (PARTITION BY child) AS child_values"
        )
        .filter("child != parent")
        .withColumns({side: get(qualified_names, side) for side in ("child", "parent")})
        .selectExpr(
            "child",
            "parent",
            "child_values",
            "shared_values",
            "shared_values / child_values AS coverage",
            "shared_values = child_values AS holds",
        )
    )
