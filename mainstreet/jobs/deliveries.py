"""Detect changed input files for jobs that load a whole delivery under one name.

These jobs skip work already completed under that name, so a rerun on modified files would succeed
without loading the changes. To prevent this, file checksums are recorded when a name is first used.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from mainstreet.operators.comparing import diff_rows
from mainstreet.schema import TEXT, columns
from mainstreet.sources import feed_files
from mainstreet.sources.store import Store, Table

# Maximum number of file names listed in an error message.
MAX_REPORTED_FILES = 20


def delivered_files(store: Store) -> Table:
    """Return the table of file names and checksums recorded on each delivery's first run."""
    return store.table(
        "delivered_files", columns(delivery=TEXT, file_name=TEXT, checksum=TEXT)
    )


def _verify_delivery_files(
    store: Store, folder: str, delivery: str, file_names: list[str]
) -> None:
    checksum_table = delivered_files(store)
    checksums_df = feed_files.file_checksums(store.spark, folder, file_names)
    checksums_df = checksums_df.withColumn("delivery", lit(delivery))
    if checksum_table.append(checksums_df, delivery):
        return
    diff_df = (
        diff_rows(checksums_df, checksum_table.read_batch(delivery))
        .select("file_name")
        .distinct()
    )
    if changed_files := sorted(name for (name,) in diff_df.take(MAX_REPORTED_FILES)):
        raise feed_files.DeliveryError(
            f"{changed_files} are new, gone or changed since the delivery {delivery} was first offered"
        )


def read_delivery(
    store: Store, folder: str, delivery: str, skip_unmatched: bool = False
) -> DataFrame:
    """Read the feed files and verify that they match those first recorded for ``delivery``.

    Raises ``DeliveryError`` listing the mismatched files before any rows are loaded.
    """
    lines_df = feed_files.read_feed_files(store.spark, folder, skip_unmatched)
    manifest = feed_files.infer_manifest(store.spark, folder)
    # An unpacked table has no feed files to verify; it is written once and is immutable.
    if file_names := [
        name for feed_file_names in manifest.values() for name in feed_file_names
    ]:
        _verify_delivery_files(store, folder, delivery, file_names)
    return lines_df
