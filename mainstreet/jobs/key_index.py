"""A bucketed primary key index, so that validating a small batch scans only a few of the keys.

The index is a Parquet table of keys clustered by bucket. Keys that include a timestamp are bucketed
by day, since deliveries of any size mostly cover the last few days. Other keys are bucketed by a
hash of their first column. A lookup pushes the batch's buckets down to the scan and filters the
result against a broadcast, so only matching index keys are shuffled. A batch too large to broadcast
is compared, in bounded partitions, with the index keys that pass its Bloom filter.

The index is refreshed incrementally by batch number. Any job may append to, replace or compact the
table; the next lookup indexes those changes first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, unix_date, xxhash64

from mainstreet.frames import union_with_label
from mainstreet.jobs.compaction import limit_batches
from mainstreet.operators import bloom
from mainstreet.operators.constraints import missing_parents
from mainstreet.operators.skew import (
    distinct_in_bounded_partitions,
    fits_broadcast,
    reduce_in_bounded_partitions,
)
from mainstreet.schema import INTEGER, PRIMARY_KEYS, TABLES, TIME, ForeignKey, columns
from mainstreet.sources.layout import prefilter_by_values, write_clustered
from mainstreet.sources.scratch import materialize
from mainstreet.sources.store import Store, Table

HASH_BUCKETS = 1 << 20


def _write_clustered_keys(keys: DataFrame, path: str) -> None:
    write_clustered(keys, path, ["bucket"], min_files=1)


class KeyIndex:
    """Primary key index for one table in a store, built lazily on the first lookup."""

    def __init__(self, store: Store, name: str):
        self._key = list(PRIMARY_KEYS[name])
        self._types = {column: TABLES[name][column].dataType for column in self._key}
        self._table = store.copy_from_base(name)
        schema = columns(bucket=INTEGER, **self._types)
        self.entries = Table(store.spark, f"{store.root}/_keys/{name}.parquet", schema)

    def _bucket(self) -> Column:
        time_columns = [
            column for column, dtype in self._types.items() if dtype == TIME
        ]
        if time_columns:
            return unix_date(col(time_columns[0]).cast("date")).alias("bucket")
        return (
            pmod(xxhash64(self._key[0]), lit(HASH_BUCKETS)).cast("int").alias("bucket")
        )

    def refresh(self) -> None:
        """Update the index, reading only the batches written since the last refresh."""
        last_change = self.entries.last_change()
        new_batches = self._table.written_after(
            int(last_change.name.removeprefix("to.")) if last_change else 0
        )
        if not new_batches:
            return
        df = self._table.read_or_empty(new_batches)
        keys_df = df.select(self._bucket(), *self._key).dropna(subset=self._key)
        mode = "append" if new_batches[0].first else "replace"
        batch_name = f"to.{new_batches[-1].number}"
        self.entries.write_batch(
            mode, batch_name, lambda path: _write_clustered_keys(keys_df, path)
        )
        limit_batches(self.entries, _write_clustered_keys)

    def _look_up(self, offered: DataFrame) -> DataFrame:
        """Return the distinct non-null keys in ``offered``, each with an ``is_stored`` flag.

        ``offered`` should be materialized. Its buckets are collected to the driver; there are at
        most ``HASH_BUCKETS``, or one per day.
        """
        self.refresh()
        offered = offered.select(*self._key).dropna()
        buckets = offered.select(self._bucket()).distinct().toArrow()["bucket"]
        entries_df = prefilter_by_values(
            self.entries.read_or_empty(), "bucket", buckets.to_numpy()
        )
        candidates_df = entries_df.select(*self._key)

        def union_with_incoming(stored_df: DataFrame) -> DataFrame:
            return union_with_label({"offered": offered, "stored": stored_df}, "side")

        def flag_existing_keys(keys: DataFrame) -> DataFrame:
            flagged_df = keys.groupBy(*self._key).agg(
                expr("any(side = 'offered') AS is_offered"),
                expr("any(side = 'stored') AS is_stored"),
            )
            return flagged_df.filter("is_offered").drop("is_offered")

        combined_df = union_with_incoming(
            bloom.prefilter(candidates_df, offered, self._key)
        )
        if fits_broadcast(offered):
            return flag_existing_keys(combined_df)
        return reduce_in_bounded_partitions(
            combined_df,
            self._key,
            flag_existing_keys,
            like=union_with_incoming(candidates_df),
        )

    def existing(self, offered: DataFrame) -> DataFrame:
        """Return the distinct non-null keys of materialized ``offered`` that exist in the table."""
        return self._look_up(offered).filter("is_stored").select(*self._key)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the distinct non-null keys of ``rows`` that do not exist in the table.

        The size of ``rows`` is measured first, so it should be cheap to reread.
        """
        incoming_df = materialize(
            distinct_in_bounded_partitions(rows.select(*self._key).dropna()),
            "offered-keys",
        )
        return self._look_up(incoming_df).filter("NOT is_stored").select(*self._key)


def find_missing_parent_keys(
    rows: DataFrame, foreign_key: ForeignKey, store: Store
) -> DataFrame:
    """Materialize and return the distinct values in ``rows`` that violate ``foreign_key``.

    A parent table written by this store is looked up through its index. Any other parent is
    scanned, because it has no batch numbers that an index could use to detect changes.
    """
    column = foreign_key.column
    parent = foreign_key.parent
    parent_column = foreign_key.parent_column
    if (
        list(PRIMARY_KEYS.get(parent, ())) != [parent_column]
        or not store.table(parent).batches()
    ):
        return missing_parents(rows, column, store.read(parent), parent_column)
    missing_df = KeyIndex(store, parent).unseen(
        rows.select(col(column).alias(parent_column))
    )
    return materialize(missing_df.toDF(column), "missing-values")
