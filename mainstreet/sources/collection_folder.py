"""A published document collection: plain JSON Lines that can be updated one part at a time.

A part is a top-level data file or folder of the collection::

    Users/partition=0/part-*.json      keyed documents are hash-partitioned by id
    Users/_partitions-8                marker for the partition count
    Users/_compression-gzip            marker for the codec, if compressed; revisions reuse it
    Tip/part-*.json                    in unkeyed collections, each file or folder is a part
    Tip/march/part-*.json              an appended, named batch
    Tip/_revisions/000001/old/...      parts replaced by a revision; nothing is deleted
    Tip/_absorbed/february             marker for a replaced batch, so it is not appended again

A revision stages its new parts along with the names of the parts they replace, then swaps them by
renaming. An interrupted swap is completed by the next job; until then, reads raise an error.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from mainstreet.frames import estimate_plan_bytes, create_local_df
from mainstreet.sources import files, json_lines

# Target partition size. Updating one document rewrites roughly this many bytes.
PARTITION_BYTES = 64 << 20
MIN_PARTITIONS = 8

# Excludes names that Spark treats as hidden, parses as partitions or uses for its part files.
_BATCH_NAME = re.compile(r"(?![_.]|part-)[\w.-]+", re.ASCII)


class UnfinishedRevisionError(RuntimeError):
    """Raised when reading a collection whose latest revision is not fully committed."""


class CollectionFolder:
    """Documents stored at ``path`` with null fields omitted, partitioned by ``key`` if set."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str | None = None,
        documents_per_file: int = json_lines.DOCUMENTS_PER_FILE,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self._documents_per_file = documents_per_file

    def _partition(self, num_partitions: int | None = None) -> Column:
        if num_partitions is None:
            markers = files.list_names(self.spark, self.path, "_partitions-*")
            if not markers:
                raise ValueError(
                    f"{self.path} is not partitioned by id; publish it again"
                )
            num_partitions = int(markers[0].rpartition("-")[2])
        return pmod(xxhash64(self.key), lit(num_partitions))

    def _compression(self) -> str:
        markers = files.list_names(self.spark, self.path, "_compression-*")
        return markers[0].rpartition("-")[2] if markers else json_lines.PLAIN

    def _writer(
        self,
        documents: DataFrame,
        num_partitions: int | None = None,
        compression: str | None = None,
    ) -> DataFrameWriter:
        docs_per_file = self._documents_per_file
        compression = compression or self._compression()
        if not self.key:
            return json_lines.document_writer(
                documents, False, docs_per_file, compression
            )
        # Rebalancing sends each partition to one task, or splits it if a hot key skews it.
        partitioned_df = documents.withColumn(
            "partition", self._partition(num_partitions)
        )
        partitioned_df = partitioned_df.hint("rebalance", "partition")
        writer = json_lines.document_writer(
            partitioned_df, False, docs_per_file, compression
        )
        return writer.partitionBy("partition")

    def publish(
        self, documents: DataFrame, compression: str = json_lines.PLAIN
    ) -> bool:
        """Write the collection if it does not exist. Return whether it was written."""
        num_partitions = max(
            MIN_PARTITIONS, estimate_plan_bytes(documents) // PARTITION_BYTES
        )

        def write(path: str) -> None:
            self._writer(documents, num_partitions, compression).json(path)
            if compression != json_lines.PLAIN:
                files.make_folder(self.spark, f"{path}/_compression-{compression}")
            if self.key:
                files.make_folder(self.spark, f"{path}/_partitions-{num_partitions}")

        return files.write_once(self.spark, self.path, write)

    def append(self, documents: DataFrame, batch_name: str) -> bool:
        """Append unkeyed documents as the part ``batch_name``. Return whether it was written.

        Idempotent per batch, even if a revision has since merged it or deleted its documents.
        """
        if self.key:
            raise ValueError(f"{self.path} is partitioned by id; revise it instead")
        if not _BATCH_NAME.fullmatch(batch_name):
            raise ValueError(f"{batch_name!r} cannot name a part of a collection")
        self.finish()
        if files.exists(self.spark, f"{self.path}/_absorbed/{batch_name}"):
            return False
        writer = self._writer(documents.select(*self.schema.names))
        return files.write_once(self.spark, f"{self.path}/{batch_name}", writer.json)

    def batches(self) -> list[str]:
        """Return the names of the batch folders, both appended and merged."""
        return list(
            filter(_BATCH_NAME.fullmatch, files.list_names(self.spark, self.path))
        )

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read ``parts`` (default: all). A later revision invalidates the returned DataFrame."""
        if self._open_revision():
            raise UnfinishedRevisionError(
                f"run the job that was revising {self.path} again"
            )
        paths = [self.path]
        if parts is not None:
            existing = set(files.list_names(self.spark, self.path))
            paths = [f"{self.path}/{part}" for part in parts if part in existing]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return json_lines.read_documents(self.spark, paths, self.schema)

    def part(self) -> Column:
        """Return a part name column, from the key or, if unkeyed, the file scanned by ``read``."""
        if self.key:
            return concat(lit("partition="), self._partition()).alias("part")
        return expr(files.entry_name_sql(self.spark, self.path)).alias("part")

    def parts_of(self, documents: DataFrame) -> list[str]:
        """Collect the distinct part names. The result is no larger than a folder listing."""
        return sorted(
            name for (name,) in documents.select(self.part()).distinct().collect()
        )

    def revise(
        self,
        parts: Sequence[str],
        documents: DataFrame,
        as_batch: bool = False,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace ``parts`` with ``documents``, which may be derived from those parts.

        Other parts are unchanged, so keyed documents must belong to ``parts``. With ``as_batch``,
        unkeyed documents are written as a single part. ``check`` receives the staged documents
        before the swap and can abort the revision by raising.
        """
        if not parts:
            return
        self.finish()
        existing = set(files.list_names(self.spark, self.path))
        revision_number = self._revision_count() + 1

        def write(path: str) -> None:
            target = (
                f"{path}/new/merged-{revision_number}" if as_batch else f"{path}/new"
            )
            self._writer(documents.select(*self.schema.names)).json(target)
            if check:
                check(json_lines.read_documents(self.spark, target, self.schema))
            if existing.difference(parts) & set(
                files.list_names(self.spark, f"{path}/new", "[!_.]*")
            ):
                raise ValueError(f"some documents belong to other parts of {self.path}")
            for part in existing.intersection(parts):
                files.make_folder(self.spark, f"{path}/replaces/{part}")
            files.make_folder(self.spark, f"{path}/old")

        files.write_once(self.spark, self._revision(revision_number), write)
        self.finish()

    def finish(self) -> None:
        """Commit the pending revision, if any, by completing its swap. Each step is idempotent."""
        if not (revision := self._open_revision()):
            return
        for part in files.list_names(self.spark, f"{revision}/replaces"):
            if _BATCH_NAME.fullmatch(part):
                files.make_folder(self.spark, f"{self.path}/_absorbed/{part}")
            if not files.exists(self.spark, f"{revision}/old/{part}"):
                files.rename(
                    self.spark, f"{self.path}/{part}", f"{revision}/old/{part}"
                )
        for part in files.list_names(self.spark, f"{revision}/new", "[!_.]*"):
            files.rename(self.spark, f"{revision}/new/{part}", f"{self.path}/{part}")
        files.make_folder(self.spark, f"{revision}/done")

    def superseded(self) -> list[str]:
        """Return the folders containing replaced parts, which are no longer read."""
        self.finish()
        return [f"{self._revision(n + 1)}/old" for n in range(self._revision_count())]

    def _revision(self, revision_number: int) -> str:
        return f"{self.path}/_revisions/{revision_number:06d}"

    def _revision_count(self) -> int:
        """Count revisions. Their numbers are contiguous, so a binary search avoids a listing."""

        def has_at_most(count: int) -> bool:
            return not files.exists(self.spark, self._revision(count + 1))

        upper_bound = 0
        while not has_at_most(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=has_at_most)

    def _open_revision(self) -> str | None:
        count = self._revision_count()
        is_pending = count and not files.exists(
            self.spark, f"{self._revision(count)}/done"
        )
        return self._revision(count) if is_pending else None
