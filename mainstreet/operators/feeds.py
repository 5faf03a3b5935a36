"""Parse raw feed lines into typed table rows.

A line is *invalid* if it is not a single JSON object, or if a value that its feed loads cannot be
cast to the column type. Invalid lines produce no rows in any table. In *valid* lines, missing keys
become null, quoted numbers are cast, unknown keys are ignored and strings are preserved exactly.
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import DataType

from mainstreet.frames import cached, fits_cache
from mainstreet.functions import json
from mainstreet.functions.conversions import (
    cast_string,
    cast_delimited_list,
    spelling_matters,
)
from mainstreet.functions.text import quoted
from mainstreet.operators.ranking import greatest_per_key
from mainstreet.schema import FEED_LINES, TABLES, TEXT, extend_schema
from mainstreet.sources.scratch import temporary_table

BAD_LINES = extend_schema(FEED_LINES, reason=TEXT, bad_keys=TEXT)
# Ordering columns for deduplication: per key, the line with the highest values is the latest.
LINE_ORDER = ("received_at", "line_id")

_ORIGIN = ("line_id", "feed", "file_name", "received_at")


@dataclass(frozen=True, eq=False)
class Feed:
    """Mapping from a feed to its tables. By default, a column reads the JSON key of the same name.

    ``renamed`` maps columns to differently named keys. ``lists`` does the same for columns that
    arrive as comma-separated strings, which are exploded into one row per token. Tokens are trimmed
    of spaces unless ``trim_tokens`` is false. Timestamps use the format ``2019-04-01 12:00:00``;
    ``iso_times`` also accepts ``2019-04-01T12:00:00.25+02:00`` and ``2019-04-01``.
    """

    name: str
    tables: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)
    lists: Mapping[str, str] = field(default_factory=dict)
    trim_tokens: bool = True
    iso_times: bool = False

    @property
    def column_types(self) -> dict[str, DataType]:
        """The data type of each column across the feed's tables."""
        return {
            column.name: column.dataType
            for table in self.tables
            for column in TABLES[table]
        }

    def key_of(self, column: str) -> str:
        """Return the source JSON key for a column."""
        return self.lists.get(column) or self.renamed.get(column, column)

    def list_column(self, table: str) -> str | None:
        """Return the table's list column, or None if it has none."""
        return next((name for name in TABLES[table].names if name in self.lists), None)


BUSINESS = Feed(
    "business", ("business", "business_category"), lists={"category": "categories"}
)
USER = Feed(
    "user",
    ("user_table", "user_elite", "user_friend"),
    lists={"elite": "elite", "friend": "friends"},
)
TIP = Feed("tip", ("tip",), renamed={"tip_text": "text", "tip_date": "date"})
CHECKIN = Feed("checkin", ("checkin",), lists={"checkin_date": "date"})
REVIEW = Feed(
    "review", ("review",), renamed={"review_text": "text", "review_date": "date"}
)

FEEDS = (BUSINESS, USER, TIP, CHECKIN, REVIEW)


def _raw_text_sql(feed: Feed, column: str) -> str:
    return f"_text.{quoted(feed.key_of(column))}"


def _typed_value_sql(feed: Feed, column: str, dtype: DataType) -> str:
    if column in feed.lists:
        return cast_delimited_list(
            _raw_text_sql(feed, column), dtype, feed.trim_tokens, feed.iso_times
        )
    return cast_string(_raw_text_sql(feed, column), dtype, feed.iso_times)


def _is_invalid_sql(feed: Feed, column: str, dtype: DataType) -> str:
    if dtype == TEXT:
        return json.is_container(_raw_text_sql(feed, column))
    if column in feed.lists:
        return f"exists(_value.{column}, token -> token IS NULL)"
    return f"{_raw_text_sql(feed, column)} IS NOT NULL AND _value.{column} IS NULL"


def _with_parsed_values(lines: DataFrame, feed: Feed) -> DataFrame:
    """Filter to the feed and add two structs: ``_text`` by JSON key and ``_value`` by column."""
    types = feed.column_types
    format_checks = {
        feed.key_of(name): partial(spelling_matters, dtype=types[name])
        for name in types
    }
    values_sql = ", ".join(
        f"{_typed_value_sql(feed, name, types[name])} AS {name}" for name in types
    )
    return (
        lines.filter(col("feed") == feed.name)
        .selectExpr(
            "*",
            f"{json.evaluate_once(json.parse_string_fields('raw_line', format_checks))} AS _text",
        )
        .selectExpr("*", f"{json.evaluate_once(f'struct({values_sql})')} AS _value")
    )


def parse_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each line of ``feed`` once into one row, without a shuffle. Supports streaming.

    The result has the lineage columns and the feed's table columns, with list columns as arrays.
    Invalid lines also have ``raw_line``, ``reason`` and, for invalid values, ``bad_keys``.
    """
    types = feed.column_types
    invalid_key_args = ", ".join(
        f"IF({_is_invalid_sql(feed, name, types[name])}, '{feed.key_of(name)}', NULL)"
        for name in sorted(types, key=feed.key_of)
    )
    bad_keys_sql = f"concat_ws('|', {invalid_key_args})"
    return (
        _with_parsed_values(lines, feed)
        .selectExpr("*", f"{json.evaluate_once(bad_keys_sql)} AS _unfit")
        .selectExpr(
            *_ORIGIN,
            "IF(_text IS NULL OR _unfit != '', raw_line, NULL) AS raw_line",
            "IF(_text IS NULL, 'malformed', IF(_unfit != '', 'unfit_value', NULL)) AS reason",
            "nullif(_unfit, '') AS bad_keys",
            "_value.*",
        )
    )


def _repair_column_sql(feed: Feed, column: str, dtype: DataType) -> tuple[str, str]:
    """Return SQL for the column with invalid values removed and for an array of its repairs."""
    key = feed.key_of(column)
    raw_sql = _raw_text_sql(feed, column)
    value_sql = f"_value.{column}"
    is_nested = json.is_container(raw_sql)

    def build_repair_struct(action: str, original: str) -> str:
        return (
            f"struct('{key}' AS json_key, '{action}' AS action, {original} AS original)"
        )

    cleared_sql = build_repair_struct(
        "cleared", f"IF({is_nested}, get_json_object(raw_line, '$.{key}'), {raw_sql})"
    )
    if column not in feed.lists:
        is_invalid = _is_invalid_sql(feed, column, dtype)
        return (
            f"IF({is_invalid}, NULL, {value_sql})",
            f"IF({is_invalid}, array({cleared_sql}), array())",
        )
    token_repair_sql = (
        f"IF(fitted IS NULL, {build_repair_struct('dropped', 'token')}, NULL)"
    )
    dropped_sql = f"array_compact(zip_with(split({raw_sql}, ','), {value_sql}, (token, fitted) -> {token_repair_sql}))"
    return (
        f"IF({is_nested}, array(), array_compact({value_sql}))",
        f"IF({is_nested}, array({cleared_sql}), IF({raw_sql} != '', {dropped_sql}, array()))",
    )


def repair_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's well-formed ``lines`` into valid rows by removing any invalid values.

    Invalid list tokens are dropped and other invalid values become null; nothing is imputed.
    ``repairs`` records each change as ``(json_key, action, original)``. Input columns are kept.
    """
    repair_exprs = {
        name: _repair_column_sql(feed, name, dtype)
        for name, dtype in feed.column_types.items()
    }
    return (
        _with_parsed_values(lines, feed)
        .filter("_text IS NOT NULL")
        .selectExpr(
            *map(quoted, lines.drop("reason").columns),
            "string(NULL) AS reason",
            *(
                f"{value_sql} AS {name}"
                for name, (value_sql, _) in repair_exprs.items()
            ),
            f"concat({', '.join(repairs_sql for _, repairs_sql in repair_exprs.values())}) AS repairs",
        )
    )


def materialize_parsed_feed(
    lines: DataFrame, feed: Feed
) -> AbstractContextManager[DataFrame]:
    """Materialize ``parse_feed`` for reuse in a ``with`` block, so each line is parsed only once.

    Small batches are cached. Large batches are written to Parquet on shared storage, which uses no
    executor storage, survives executor loss and lets each reader benefit from column pruning.
    """
    parsed = parse_feed(lines, feed)
    return (
        cached(parsed)
        if fits_cache(lines)
        else temporary_table(parsed, f"parsed-{feed.name}")
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.filter("reason IS NULL")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, unchanged, with the ``BAD_LINES`` schema."""
    return parsed.filter("reason IS NOT NULL").select(*BAD_LINES.names)


def table_rows(
    parsed: DataFrame, feed: Feed, table: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the rows of ``table`` from the valid lines, passing through the ``keep`` columns."""
    select_exprs = [
        f"explode({name}) AS {name}" if name in feed.lists else name
        for name in TABLES[table].names
    ]
    return filter_valid_lines(parsed).selectExpr(*select_exprs, *keep)


def rows_per_line(feed: Feed) -> Column:
    """Return the number of rows that a valid parsed line produces across the feed's tables."""
    list_columns = map(feed.list_column, feed.tables)
    return expr(
        " + ".join(f"size({column})" if column else "1" for column in list_columns)
    )


def latest_lines(parsed: DataFrame, key: str) -> DataFrame:
    """Return the latest valid line for each non-null value of the ``key`` column."""
    return greatest_per_key(
        filter_valid_lines(parsed).filter(f"{key} IS NOT NULL"), [key], LINE_ORDER
    )


def profile_json_keys(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Count lines by feed, top-level key and JSON type.

    Every line that is a single JSON object is counted, even if its values are invalid. This exposes
    schema drift (renamed, dropped or newly quoted fields) before it is loaded as nulls.
    """
    return (
        lines.filter(col("feed").isin([feed.name for feed in feeds]))
        .selectExpr("feed", f"inline_outer({json.infer_key_types('raw_line')})")
        .filter("json_key IS NOT NULL")
        .groupBy("feed", "json_key", "json_type")
        .agg(count("*").alias("line_count"))
    )
