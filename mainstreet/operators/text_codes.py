"""Hash encoding of string columns for searches that only compare values for equality.

Different hashes always mean different strings, but equal hashes may, rarely, be a collision.
Collisions are checked against the original strings after a search, only for the hashes it used.
"""

from collections.abc import Callable, Collection, Iterator
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    expr,
    sha2,
    unhex,
    when,
    xxhash64,
)

from mainstreet.frames import create_local_df
from mainstreet.functions.text import quoted
from mainstreet.operators import bloom
from mainstreet.schema import columns
from mainstreet.sources.scratch import materialize

TextEncoder = Callable[[Column], Column]

# String encoders, shortest output first. The last one returns the string unchanged.
TEXT_CODES: tuple[TextEncoder, ...] = (
    xxhash64,
    lambda text: unhex(sha2(text, 256)),
    concat,
)
# Above this many strings a 64-bit collision is likely, so the 64-bit hash is skipped.
MAX_SHORT_CODED_TEXTS = 1 << 30


class CodedTable:
    """``original`` with its string columns (``texts``) encoded by ``code``. Nulls are preserved."""

    def __init__(self, original: DataFrame, code: TextEncoder):
        self.texts = [name for name, dtype in original.dtypes if dtype == "string"]
        self._original = original
        self._code = code

    @classmethod
    def choices(cls, original: DataFrame, row_count: int) -> Iterator["CodedTable"]:
        """Return a candidate table for each applicable encoder, shortest encoding first."""
        string_count = row_count * sum(
            dtype == "string" for _, dtype in original.dtypes
        )
        encoders = (
            TEXT_CODES[1:] if string_count > MAX_SHORT_CODED_TEXTS else TEXT_CODES
        )
        return (cls(original, encoder) for encoder in encoders)

    @cached_property
    def rows(self) -> DataFrame:
        """The encoded rows, materialized unless the table is too narrow to benefit."""
        string_cols = {name: F.col(quoted(name)) for name in self.texts}
        encoded_cols = {
            name: when(col.isNotNull(), self._code(col))
            for name, col in string_cols.items()
        }
        rows = self._original.withColumns(encoded_cols)
        return (
            materialize(rows, "coded")
            if string_cols and len(rows.columns) > 2
            else rows
        )

    def is_exact(
        self,
        full_check_cols: Collection[str],
        codes: Collection[tuple[str, object]] = (),
    ) -> bool:
        """Return whether all hashes in ``full_check_cols`` and ``codes`` are collision-free.

        ``codes`` holds ``(column, hash)`` pairs. A hash that occurs once needs no check, so only
        the strings of the given hashes and of duplicate hashes are shuffled.
        """
        full_check_cols = [name for name in self.texts if name in full_check_cols]
        checked_cols = sorted({*full_check_cols, *(name for name, _ in codes)})
        if not checked_cols:
            return True

        def stack_columns(
            rows: DataFrame, col_names: list[str], output_col: str
        ) -> DataFrame:
            return rows.select(
                explode(array(*map(quoted, col_names))).alias(output_col)
            ).dropna()

        schema = columns(code=self.rows.schema[checked_cols[0]].dataType)
        candidates_df = create_local_df(
            self.rows.sparkSession, {(code,) for _, code in codes}, schema
        )
        if full_check_cols:
            duplicates_df = (
                stack_columns(self.rows, full_check_cols, "code")
                .groupBy("code")
                .count()
                .filter("count > 1")
            )
            candidates_df = materialize(
                candidates_df.union(duplicates_df.select("code")), "suspect-codes"
            )
        strings_df = stack_columns(self._original, checked_cols, "text")
        strings_df = strings_df.withColumn("code", self._code(F.col("text")))
        by_code = bloom.prefilter(strings_df, candidates_df, ["code"]).groupBy("code")
        return (
            by_code.agg(expr("min(text) < max(text) AS shared"))
            .filter("shared")
            .isEmpty()
        )


def encode_text_columns(rows: DataFrame) -> DataFrame:
    """Encode all string columns with the first encoder that produces no collisions."""
    candidates = CodedTable.choices(rows, rows.count())
    return next(table.rows for table in candidates if table.is_exact(table.texts))
