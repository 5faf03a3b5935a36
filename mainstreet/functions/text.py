"""String expressions."""

import string
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract_all, translate


def contains_any(column: str, terms: Iterable[str]) -> Column:
    """Check whether the column contains any of ``terms`` (case-sensitive, no wildcards)."""
    text = col(column)
    return reduce(or_, (text.contains(term) for term in terms), lit(False))


def words(text: Column | str) -> Column:
    """Tokenize text into maximal runs of Unicode letters, preserving order and case."""
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def normalize_text(text: Column | str) -> Column:
    """Remove spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return translate(text, string.ascii_uppercase + " ", string.ascii_lowercase)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
