"""Lossless decomposition of a table into third normal form (3NF).

A table violates 3NF when a set of columns that is not a superkey determines a non-prime column.
Such dependent columns move to a separate table, keyed by their determinant, until every part is in
3NF. Each split is reversible with a many-to-one join, with no lost or spurious rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from mainstreet.functions.text import quoted
from mainstreet.operators.bloom import DuplicateFilter
from mainstreet.operators.comparing import summarize_differences
from mainstreet.operators.dependencies import Columns, Dependency
from mainstreet.operators.skew import fits_broadcast, skew_join

# A keyed table cannot contain duplicate rows, so the main part stores their count in this column.
COPY_COUNT_COLUMN = "row_copies"


@dataclass(frozen=True)
class Part:
    """One table of a decomposition. Its ``lookups`` are joined to it on their keys, in order."""

    columns: Columns
    key: Columns
    lookups: tuple["Part", ...] = ()

    def walk(self) -> Iterator["Part"]:
        """Yield this part and all its descendants, depth first."""
        yield self
        for lookup in self.lookups:
            yield from lookup.walk()


def compute_closure(columns: Columns, dependencies: Sequence[Dependency]) -> Columns:
    """Return the attribute closure: ``columns`` plus every column they determine."""
    while (
        new_columns := {dep.rhs for dep in dependencies if columns >= set(dep.lhs)}
        - columns
    ):
        columns |= new_columns
    return columns


def find_minimal_keys(
    columns: Columns, dependencies: Sequence[Dependency]
) -> list[Columns]:
    """Return the candidate keys, smallest first, using the Lucchesi-Osborn (1978) algorithm."""

    def minimize_key(key: Columns) -> Columns:
        for column in sorted(key, reverse=True):
            if compute_closure(key - {column}, dependencies) >= columns:
                key -= {column}
        return key

    keys, pending = [], [minimize_key(columns)]
    while pending:
        keys.append(pending.pop())
        for lhs, rhs in dependencies:
            superkey = keys[-1] - {rhs} | set(lhs)
            if not any(known_key <= superkey for known_key in keys + pending):
                pending.append(minimize_key(superkey))
    return sorted(keys, key=lambda key: (len(key), sorted(key)))


def project_dependencies(
    dependencies: Sequence[Dependency], columns: Columns
) -> list[Dependency]:
    """Project ``dependencies`` onto ``columns``, including those implied via other columns."""
    projected = set(dependencies)
    for excluded in sorted(
        {name for lhs, rhs in projected for name in (*lhs, rhs)} - columns
    ):
        incoming = {dep for dep in projected if dep.rhs == excluded}
        outgoing = {dep for dep in projected if excluded in dep.lhs}
        projected = projected - incoming - outgoing | {
            Dependency(
                tuple(sorted({*in_dep.lhs, *out_dep.lhs} - {excluded})), out_dep.rhs
            )
            for in_dep in incoming
            for out_dep in outgoing
            if out_dep.rhs not in in_dep.lhs
        }
    return sorted(projected)


def decompose(columns: Columns, dependencies: Sequence[Dependency]) -> Part:
    """Plan a 3NF decomposition with respect to ``dependencies`` and those they imply."""
    projected = project_dependencies(dependencies, columns)
    keys = find_minimal_keys(columns, projected)
    non_prime_columns = columns.difference(*keys)
    violating_determinants = [
        frozenset(lhs)
        for lhs, rhs in projected
        if rhs in non_prime_columns and not any(key.issubset(lhs) for key in keys)
    ]
    if not violating_determinants:
        return Part(columns, keys[0])
    lhs = min(violating_determinants, key=len)
    dependent_columns = (compute_closure(lhs, projected) & non_prime_columns) - lhs
    lookup = replace(decompose(lhs | dependent_columns, projected), key=lhs)
    main = decompose(columns - dependent_columns, projected)
    return replace(main, lookups=(*main.lookups, lookup))


def get_distinct_part_rows(df: DataFrame, part: Part, count_copies: bool) -> DataFrame:
    """Return the distinct rows of a part, preserving the source column order.

    For a large table, only rows with a possibly duplicated hash are shuffled and compared. The
    rest are known to be unique.
    """
    column_names = [quoted(name) for name in df.columns if name in part.columns]
    part_df = df.select(*column_names)
    row_hash = xxhash64(*column_names)

    def count_occurrences(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*column_names).agg(count("*").alias(COPY_COUNT_COLUMN))

    if fits_broadcast(part_df):
        distinct_df = count_occurrences(part_df)
    else:
        flagged_df = DuplicateFilter(part_df.select(row_hash)).mark(
            part_df, row_hash, "_is_lone"
        )
        unique_df = flagged_df.filter("_is_lone").select(
            *column_names, lit(1).alias(COPY_COUNT_COLUMN)
        )
        distinct_df = count_occurrences(flagged_df.filter("NOT _is_lone")).union(
            unique_df
        )
    return distinct_df if count_copies else distinct_df.drop(COPY_COUNT_COLUMN)


def reconstruct_table(part: Part, read_part: Callable[[Part], DataFrame]) -> DataFrame:
    """Rebuild the original table by joining a part to its lookups, loaded with ``read_part``."""
    joined_df = part_df = read_part(part)
    for lookup in part.lookups:
        # A struct key makes the join null-safe, consistent with how dependencies treat nulls.
        join_key = struct(*map(quoted, sorted(lookup.key)))
        lookup_df = (
            reconstruct_table(lookup, read_part)
            .withColumn("_key", join_key)
            .drop(*lookup.key)
        )
        # Detect hot keys in the stored part if it has the key columns, to avoid recomputing joins.
        skew_reference = (
            part_df.withColumn("_key", join_key) if lookup.key <= part.columns else None
        )
        joined_df = skew_join(
            joined_df.withColumn("_key", join_key),
            lookup_df,
            ["_key"],
            like=skew_reference,
        ).drop("_key")
    return joined_df


def count_join_errors(original_df: DataFrame, joined_df: DataFrame) -> DataFrame:
    """Return one row with the exact ``lost_rows`` and ``invented_rows`` counts of ``joined_df``."""
    signed_counts = original_df.withColumn(COPY_COUNT_COLUMN, lit(1)).unionByName(
        joined_df.withColumn(COPY_COUNT_COLUMN, -col(COPY_COUNT_COLUMN))
    )
    grouped = signed_counts.groupBy(*map(quoted, original_df.columns))
    return summarize_differences(grouped.agg(F.sum(COPY_COUNT_COLUMN).alias("surplus")))
