"""DataFrame helpers shared by the operators: row keys, materialization and joining results back.

Operators work on narrow tables keyed by ``row_key`` and join their results back at the end. That
join shuffles the texts at most once, and not at all if the caller does not select them.
"""

import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from mainstreet.operators.ranking import with_running_total
from mainstreet.operators.skew import (
    HotKeys,
    SkewedSide,
    avg_rows_per_partition,
    fits_broadcast,
)
from mainstreet.sources.scratch import LoopState, materialize

# A word is a maximal run of characters other than ASCII whitespace, matching bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
# Per-session stack of the setting's previous values, one for each running step.
_saved_cleanup_settings: dict[SparkSession, list[str]] = defaultdict(list)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def row_key(*extra_cols: Column | str) -> Column:
    """Build an ``(id, content)`` key. A hash of text and ``extra_cols`` disambiguates equal ids."""
    hash_cols = ["text", *extra_cols]
    content_hash = xxhash64(*hash_cols, *map(isnull, hash_cols))
    return struct(col("doc_id").alias("id"), content_hash.alias("content"))


def private_name(label: str) -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"{label}_{uuid.uuid4().hex}"


def _join_by_key(
    df: DataFrame, results: DataFrame, key: str, dup_index_col: str | None
) -> DataFrame:
    joined = df.join(results, key, "left")
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key)).cast("long")
    return joined.withColumn(dup_index_col, row_number - 1) if dup_index_col else joined


def _join_by_position(
    df: DataFrame, results: DataFrame, key: str, dup_index_col: str | None
) -> DataFrame:
    """Skew-safe ``_join_by_key``. Row ids are materialized to stay stable across task retries."""
    row_id = private_name("place")
    indexed = stored(
        df.withColumn(row_id, monotonically_increasing_id()), "crowded-rows"
    )
    row_keys = indexed.select(key, row_id)
    if dup_index_col:
        numbered = with_running_total(
            row_keys, [col(row_id)], lit(1), dup_index_col, keys=[key]
        )
        row_keys = stored(
            numbered.withColumn(dup_index_col, col(dup_index_col) - 1), "crowded-places"
        )
    return (
        indexed.drop(key)
        .join(skew_join(row_keys, results, [key], "left"), row_id)
        .drop(row_id)
    )


def attach_results(
    docs: DataFrame, key: Column, results: DataFrame, dup_index_col: str | None = None
) -> DataFrame:
    """Left-join ``docs`` with ``results``, which must have at most one row per ``key``.

    Materialized results within the broadcast threshold avoid shuffling the texts.
    If given, ``dup_index_col`` names a column that numbers rows sharing a key, starting at 0. Hot
    ids, which have more rows than an average partition, are joined and numbered across many tasks.
    """
    join_key = private_name("key")
    results = results.withColumnRenamed("key", join_key)
    # Casting inside the join would hide its partitioning and make the row numbering shuffle again.
    keyed = docs.withColumn(join_key, key.cast(results.schema[join_key].dataType))
    keyed = keyed.drop(*results.drop(join_key).columns)
    hot_keys = HotKeys(docs, ["doc_id"], avg_rows_per_partition(docs))
    if not hot_keys.found:
        return _join_by_key(keyed, results, join_key, dup_index_col).drop(join_key)
    (unskewed, skewed), results = hot_keys.split(keyed), stored(results, "results")
    joined = _join_by_key(unskewed, results, join_key, dup_index_col)
    return joined.unionByName(
        _join_by_position(skewed, results, join_key, dup_index_col)
    ).drop(join_key)


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized, possibly skewed ``df`` with ``lookup``, which has few rows per key.

    Unless ``lookup`` can be broadcast, keys with more rows than an average partition are sharded.
    """
    shard_rows = None if fits_broadcast(lookup) else avg_rows_per_partition(df)
    return SkewedSide(df, keys, shard_rows=shard_rows).join(lookup, how)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the ``with`` block as soon as it finishes.

    Blocks may overlap in any order; the last to exit restores the original setting.
    """
    with _cleanup_lock:
        _saved_cleanup_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                _SHUFFLE_CLEANUP_SETTING, _saved_cleanup_settings[spark].pop()
            )


def stored(df: DataFrame, target: str | LoopState) -> DataFrame:
    """Materialize ``df`` to shared storage, under a label or replacing an obsolete loop state.

    The step's shuffle files are cleaned up immediately because they can be as large as the corpus.
    """
    with freeing_shuffles(df.sparkSession):
        return materialize(df, target) if isinstance(target, str) else target.save(df)


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column``, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0
