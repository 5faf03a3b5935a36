"""Suggested corrections for values that are inconsistent with the rest of their table.

A suggestion is never blank and never has more formatting issues than the value it would replace.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    desc,
    lit,
    max_by,
    rank,
    regexp_replace,
    struct,
    when,
)

from mainstreet.operators.skew import skew_join

# Formatting issues: extra or non-standard whitespace, no uppercase letter, no lowercase letter.
_FORMAT_ISSUE_PATTERNS = (r"^ | $|  |[\s\p{Z}&&[^ ]]", r"^\P{Lu}*$", r"^\P{Ll}*$")


def _letters(column: str) -> Column:
    return regexp_replace(column, r"[^\p{L}\p{N}]", "")


def _count_format_issues(column: str) -> Column:
    return sum(
        col(column).rlike(pattern).cast("int") for pattern in _FORMAT_ISSUE_PATTERNS
    )


def find_spelling_variants(
    df: DataFrame, column: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return non-canonical spellings, each with its ``row_count`` and the ``usual_spelling``.

    Two values are variants if they have the same ``group_keys`` and the same letters and digits,
    ignoring case and accents. The canonical spelling is the most frequent of those with the fewest
    formatting issues. If two tie on both criteria, no correction is suggested for that name.
    """
    match_key = struct(
        *group_keys, collate(_letters(column), "UNICODE_CI_AI").alias("letters")
    )
    spellings = (
        df.filter(_letters(column) != "")
        .groupBy(*group_keys, column)
        .agg(count("*").alias("row_count"))
        .withColumn("_name", match_key)
    )
    rank_window = Window.partitionBy("_name").orderBy(
        _count_format_issues(column), desc("row_count")
    )
    canonical_spellings = (
        spellings.withColumn("_standing", rank().over(rank_window))
        .filter("_standing = 1")
        .groupBy("_name")
        .agg(when(count("*") == 1, F.min(column)).alias("usual_spelling"))
    )
    return (
        spellings.join(canonical_spellings, "_name")
        .filter(f"{column} != usual_spelling")
        .drop("_name")
    )


def find_majority_mismatches(
    df: DataFrame, lhs: Sequence[str], rhs: str, min_votes: int = 3
) -> DataFrame:
    """Return rows whose text ``rhs`` is missing or differs from the majority for their ``lhs``.

    Each row includes the majority ``usual_value`` and its ``votes``. A value with no letters or
    digits counts as missing. A majority requires at least ``min_votes`` rows and more than half of
    the non-missing values. Rows with a null in ``lhs`` are skipped, as their group is unknown.
    """
    has_value = coalesce(_letters(rhs) != "", lit(False))
    majority_values = (
        df.dropna(subset=lhs)
        .filter(has_value)
        .groupBy(*lhs, rhs)
        .count()
        .groupBy(*lhs)
        .agg(
            max_by(rhs, "count").alias("usual_value"),
            F.max("count").alias("votes"),
            F.sum("count").alias("_cast"),
        )
        .filter(f"votes >= {min_votes} AND 2 * votes > _cast")
    )
    mismatches = skew_join(df, majority_values.drop("_cast"), lhs).filter(
        f"NOT {rhs} <=> usual_value"
    )
    return mismatches.filter(
        ~has_value | (_count_format_issues("usual_value") <= _count_format_issues(rhs))
    )
