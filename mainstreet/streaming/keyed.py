"""A merge-on-read table for streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from mainstreet.operators.ranking import greatest_per_key
from mainstreet.sources.layout import look_up
from mainstreet.sources.store import Store, Table
from mainstreet.streaming.runner import advance_state, for_each_batch

# Version column for results that are updated by each micro-batch.
BATCH_NUMBER = "batch_number"


@dataclass(frozen=True)
class KeyedTable:
    """A table exposing the latest row per ``keys``, as ordered by the ``version`` columns.

    A merge appends only the changed rows, so its cost is independent of table size, and reads
    deduplicate by key. Every ``compact_after`` merges, the table is compacted to drop superseded
    rows. Rows are stored sorted by key, so a lookup of a few keys can skip most files and
    pages.
    """

    name: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str] = (BATCH_NUMBER,)
    compact_after: int = 24

    def table(self, store: Store) -> Table:
        """Return the underlying table, including superseded rows."""
        return store.table(self.name, self.schema)

    def read(self, store: Store, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in ``only``."""
        df = self.table(store).read_or_empty()
        if only is not None:
            df = look_up(df, only.select(*self.keys))
        return greatest_per_key(df, self.keys, self.version).drop(BATCH_NUMBER)

    def merge(self, store: Store, updates_df: DataFrame, batch_name: str) -> bool:
        """Upsert rows, keeping each key's highest version. Return False if the batch exists."""
        table = self.table(store)
        was_written = table.append(
            updates_df.sortWithinPartitions(*self.keys), batch_name
        )
        if len(table.batches()) > self.compact_after:
            latest_df = greatest_per_key(table.read(), self.keys, self.version)
            table.replace(latest_df.orderBy(*self.keys), f"{batch_name}.all")
        return was_written

    def follow(self, store: Store, aggregate_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts the updated groups of a streaming aggregation."""

        def upsert_batch(updates_df: DataFrame, batch_name: str, batch_id: int) -> None:
            if not self.merge(
                store, updates_df.withColumn(BATCH_NUMBER, lit(batch_id)), batch_name
            ):
                advance_state(updates_df)

        return for_each_batch(aggregate_df, store, self.name, upsert_batch)
