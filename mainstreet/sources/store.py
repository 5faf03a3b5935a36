"""Parquet tables with idempotent writes, keyed by batch name.

Each table is a folder with one Parquet subfolder per batch::

    tip.parquet/000001-append-march
    tip.parquet/000002-replace-cleanup        supersedes all earlier batches
    tip.parquet/000003-append-april
    tip.parquet/000004-append-may
    tip.parquet/000005-from3-compacted-5      compacts and supersedes batches 3 and 4
    tip.parquet/_superseded/batch-february    an old superseded batch, moved to the archive

Nothing is overwritten or deleted, so a job can read the table it is replacing. A plain Parquet
file or folder written by another tool can also be read as a table. Each table supports only one
writer job at a time.
"""

import logging
import math
import os
import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from mainstreet.frames import create_local_df
from mainstreet.schema import FEED_LINES, TABLES
from mainstreet.sources import files

log = logging.getLogger(__name__)

DECLARED_SCHEMAS = {**TABLES, "feed_lines": FEED_LINES}
# A superseded batch stays in place for this many more batches so that active readers can finish.
GRACE_BATCHES = 32

_BATCH_NAME = re.compile(r"[\w.-]+", re.ASCII)
_BATCH_FOLDER = re.compile(
    rf"(\d+)-(append|replace|from\d+)-({_BATCH_NAME.pattern})", re.ASCII
)


class Batch(NamedTuple):
    """Metadata for one batch folder of a table."""

    number: int
    mode: str
    name: str
    path: str

    @property
    def is_compaction(self) -> bool:
        """Whether this batch only rewrites the rows of the batches it supersedes."""
        return self.mode.startswith("from")

    @property
    def first(self) -> int:
        """The lowest batch number this batch covers, or 0 if it supersedes all earlier batches."""
        if self.is_compaction:
            return int(self.mode.removeprefix("from"))
        return self.number if self.mode == "append" else 0


def _visible_batches(batches: Sequence[Batch]) -> list[Batch]:
    visible, superseded_from = [], math.inf
    for batch in reversed(batches):
        if batch.number < superseded_from:
            visible.append(batch)
            superseded_from = superseded_from if batch.mode == "append" else batch.first
    return visible[::-1]


class Table:
    """A Parquet table. If ``schema`` is omitted, it is inferred from the files."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._archive = f"{path}/_superseded"

    def _history(self) -> list[Batch]:
        matches = map(
            _BATCH_FOLDER.fullmatch, files.list_names(self.spark, self.path, "[0-9]*")
        )
        return sorted(
            Batch(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
            if match
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*paths)

    def _path_of(self, batch_name: str) -> str:
        if not _BATCH_NAME.fullmatch(batch_name):
            raise ValueError(
                f"a batch name takes letters, digits, '_', '.' and '-': {batch_name!r}"
            )
        matching_paths = (
            batch.path for batch in self._history() if batch.name == batch_name
        )
        return next(matching_paths, f"{self._archive}/batch-{batch_name}")

    def current(self) -> list[Batch]:
        """Return the batches in the current snapshot, oldest first."""
        return _visible_batches(self._history())

    def batches(self) -> list[str]:
        """Return the names of the ``current`` batches."""
        return [batch.name for batch in self.current()]

    def last_change(self) -> Batch | None:
        """Return the latest batch that is not a compaction, if any."""
        return next((b for b in reversed(self._history()) if not b.is_compaction), None)

    def next_name(self, prefix: str) -> str:
        """Return an unused batch name built from ``prefix`` and the next batch number."""
        return f"{prefix}-{self._next_number()}"

    def _next_number(self) -> int:
        return max((batch.number for batch in self._history()), default=0) + 1

    def has(self, batch_name: str) -> bool:
        """Return whether the batch was ever written, even if it has since been superseded."""
        return files.exists(self.spark, self._path_of(batch_name))

    def written_after(self, batch_number: int) -> list[Batch]:
        """Return the current batches that may contain rows written after ``batch_number``.

        If the earliest has ``first == 0``, the result covers the whole table.
        """
        history = self._history()
        for batch in history:
            if batch.is_compaction and batch.number == batch_number + 1:
                batch_number += 1
        return [
            batch for batch in _visible_batches(history) if batch.number > batch_number
        ]

    def superseded(self) -> list[str]:
        """Return the folders of superseded batches.

        Their files can be deleted, but the folders must remain as a record of written batches.
        """
        history = self._history()
        superseded_batches = sorted(set(history).difference(_visible_batches(history)))
        archived = (
            f"{self._archive}/{name}"
            for name in files.list_names(self.spark, self._archive)
        )
        return [*archived, *(batch.path for batch in superseded_batches)]

    def read(self) -> DataFrame:
        """Read the current snapshot. It stays readable for the next ``GRACE_BATCHES`` writes."""
        return self._scan([batch.path for batch in self.current()] or [self.path])

    def read_or_empty(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read ``batches`` (default: all), or return an empty DataFrame if there are none."""
        if batches is None and files.has_data(self.spark, self.path):
            return self.read()
        paths = [batch.path for batch in batches or ()]
        return (
            self._scan(paths) if paths else create_local_df(self.spark, [], self.schema)
        )

    def read_batch(self, batch_name: str) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan([self._path_of(batch_name)])

    def with_all_columns(self, batches: Sequence[Batch]) -> "Table":
        """Return this table with its schema extended by any extra columns in ``batches``."""
        paths = [
            batch.path for batch in batches if files.has_data(self.spark, batch.path)
        ]
        merged_schema = (
            self.spark.read.parquet(*paths, mergeSchema=True).schema if paths else []
        )
        fields = {field.name: field for field in self.schema or []}
        extra_fields = [field for field in merged_schema if field.name not in fields]
        return Table(
            self.spark, self.path, StructType([*fields.values(), *extra_fields])
        )

    def append(self, df: DataFrame, batch_name: str) -> bool:
        """Append ``df``, creating the table if needed. Return False if the batch already exists."""
        return self.write_batch("append", batch_name, self._typed(df).write.parquet)

    def replace(self, df: DataFrame, batch_name: str) -> bool:
        """Replace all rows with ``df``. Skip and return False if the batch already exists."""
        return self.write_batch("replace", batch_name, self._typed(df).write.parquet)

    def create(self, df: DataFrame, rebuild: bool = False) -> bool:
        """Write ``df`` if the table is missing or ``rebuild`` is set. Return True if written."""
        return (rebuild or not self._history()) and self.replace(
            df, self.next_name("build")
        )

    def append_each(
        self, df: DataFrame, batch_col: Column, batch_names: Iterable[str]
    ) -> None:
        """Split ``df`` by ``batch_col`` and append each of ``batch_names`` not yet written.

        The input is scanned once, regardless of the number of batches.
        """
        missing = [name for name in batch_names if not self.has(name)]
        if not missing:
            return
        staging = files.OwnedFolder(self.spark, self.path, "_staging")
        columns = [
            df[field.name].cast(field.dataType) for field in self.schema or df.schema
        ]
        try:
            batched_df = df.filter(batch_col.isin(missing)).select(
                *columns, batch_col.alias("_batch")
            )
            batched_df.write.partitionBy("_batch").parquet(staging.path)
            for name in missing:
                staged_path = f"{staging.path}/_batch={name}"
                files.make_folder(self.spark, staged_path)
                self.write_batch(
                    "append", name, partial(files.rename, self.spark, staged_path)
                )
        finally:
            staging.remove()

    def compact(self, batches: Sequence[Batch], write: Callable[[str], None]) -> None:
        """Compact ``batches``, which must be the latest current batches, into a single batch.

        ``write`` must output the same rows. The new batch's name keeps their common prefix.
        """
        current = self.current()
        start_number = 0 if batches[0] == current[0] else batches[0].first
        if list(batches) != [
            batch for batch in current if batch.number >= start_number
        ]:
            raise ValueError(f"only the latest batches of {self.path} can be compacted")
        prefix = os.path.commonprefix([batch.name for batch in batches]).partition(
            "compacted"
        )[0]
        self.write_batch(
            f"from{start_number}", self.next_name(f"{prefix}compacted"), write
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema) if self.schema else df

    def write_batch(
        self, mode: str, batch_name: str, write: Callable[[str], None]
    ) -> bool:
        """Like ``append`` or ``replace``, but the ``write`` callback controls the file layout."""
        if self.has(batch_name):
            log.info("skipped batch %s, which %s already has", batch_name, self.path)
            return False
        # Check for data first, so a batch added concurrently by another thread is in the history.
        if files.has_data(self.spark, self.path) and not self._history():
            raise ValueError(
                f"{self.path} is plain Parquet; write to a copy in another store"
            )
        folder = f"{self.path}/{self._next_number():06d}-{mode}-{batch_name}"
        was_written = files.write_once(self.spark, folder, write)
        if mode != "append":
            self._archive_hidden()
        return was_written

    def _archive_hidden(self) -> None:
        """Archive superseded batches past the grace period to keep the table listing short.

        Archived batches are looked up by name, without listing the archive.
        """
        old_batches = self._history()[:-GRACE_BATCHES]
        for batch in sorted(set(old_batches).difference(_visible_batches(old_batches))):
            files.make_folder(self.spark, self._archive)
            files.rename(self.spark, batch.path, f"{self._archive}/batch-{batch.name}")


class Store:
    """A folder of tables, each at ``NAME.parquet``.

    With a ``base``, the store is a copy-on-write overlay: each table is read from the base until
    it is first written here, and the base is never modified.
    """

    def __init__(self, spark: SparkSession, root: str, base: "Store | None" = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base = base

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return this store's own table ``name``. ``schema`` defaults to the declared schema."""
        path = f"{self.root}/{name}.parquet"
        return Table(self.spark, path, schema or DECLARED_SCHEMAS.get(name))

    def _holder(self, name: str) -> Table:
        table = self.table(name)
        return self.base._holder(name) if self.base and not table.batches() else table

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self._holder(name).read()

    def discover(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return Table(self.spark, self._holder(name).path).read()

    def copy_from_base(self, name: str) -> Table:
        """Return this store's own table for appending, initializing it from the base if needed."""
        table = self.table(name)
        if self.base and files.has_data(self.spark, self.base._holder(name).path):
            table.create(self.base.read(name))
        return table
