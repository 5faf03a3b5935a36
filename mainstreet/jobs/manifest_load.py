"""Load deliveries incrementally, ingesting each file exactly once.

A store identifies a file by its delivery and name, and records a checksum of its content.
Deliveries can therefore reuse file names, a resent file adds nothing, and a file resent with
different content is reported as rejected instead of being skipped or duplicated. Optionally, files
are also deduplicated by content, so one resent under another name or delivery adds nothing.

A run first claims its new files under a batch name, then loads them, and finally records per-file
counts. The next run resumes a pending claim under the same name, so an interruption at any point
neither loses nor duplicates rows.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mainstreet.frames import create_local_df, union_all, union_with_label
from mainstreet.jobs import load
from mainstreet.jobs.compaction import limit_batches
from mainstreet.operators.comparing import count_rows_per_key
from mainstreet.operators.feeds import FEEDS
from mainstreet.schema import BIGINT, TEXT, columns, extend_schema
from mainstreet.sources import feed_files, files
from mainstreet.sources.feed_files import DeliveryError, Manifest
from mainstreet.sources.store import Store, Table

log = logging.getLogger(__name__)

_COUNT_COLUMN_TYPES = {"rows_added": BIGINT, "lines_quarantined": BIGINT}
_FILE_IDENTITY_SCHEMA = columns(delivery=TEXT, feed=TEXT, file_name=TEXT, checksum=TEXT)
_STATUS_SCHEMA = columns(feed=TEXT, file_name=TEXT, status=TEXT)
REPORT_SCHEMA = columns(
    delivery=TEXT, feed=TEXT, file_name=TEXT, status=TEXT, **_COUNT_COLUMN_TYPES
)


def _get_claimed_files_table(store: Store) -> Table:
    return store.table(
        "claimed_files", extend_schema(_FILE_IDENTITY_SCHEMA, folder=TEXT)
    )


def loaded_files(store: Store) -> Table:
    """Return the table of fully loaded files with their checksums, row and bad line counts."""
    return store.table(
        "loaded_files", extend_schema(_FILE_IDENTITY_SCHEMA, **_COUNT_COLUMN_TYPES)
    )


def _load_claim(
    store: Store, claim_name: str, folder: str, manifest: Manifest, iso_times: bool
) -> None:
    claimed_df = _get_claimed_files_table(store).read_batch(claim_name)
    lines = feed_files.read_manifest_files(store.spark, folder, manifest)
    load.load_delivery(
        lines, store, claimed_df.first().delivery, True, iso_times, batch=claim_name
    )
    batch_by_feed = {feed: load.batch_name(claim_name, feed) for feed in FEEDS}
    written_dfs = {
        "rows_added": union_all(
            load.traced(store, table).read_batch(batch).select("file_name")
            for feed, batch in batch_by_feed.items()
            for table in feed.tables
        ),
        "lines_quarantined": union_all(
            map(load.quarantine(store).read_batch, batch_by_feed.values())
        ),
    }
    file_counts_df = claimed_df.join(
        count_rows_per_key(written_dfs, "file_name"), "file_name", "left"
    )
    loaded_files(store).append(file_counts_df.fillna(0).coalesce(1), claim_name)


def _resume_pending_claim(store: Store, iso_times: bool) -> list[str]:
    """Finish an interrupted load if its files are unchanged; return the resumed claim, if any."""
    last_claim = _get_claimed_files_table(store).last_change()
    if not last_claim or loaded_files(store).has(last_claim.name):
        return []
    # Safe to collect: a claim is no larger than the manifest it was created from.
    claimed_files = (
        _get_claimed_files_table(store).read_batch(last_claim.name).collect()
    )
    manifest = defaultdict(list)
    for file in claimed_files:
        manifest[file.feed].append(file.file_name)
    folder = claimed_files[0].folder
    expected_checksums = {file.file_name: file.checksum for file in claimed_files}
    feed_files.find_unlisted_files(store.spark, folder, manifest)
    actual_checksums = dict(
        feed_files.file_checksums(
            store.spark, folder, list(expected_checksums)
        ).collect()
    )
    if changed := sorted(
        name
        for name in expected_checksums
        if actual_checksums[name] != expected_checksums[name]
    ):
        raise DeliveryError(
            f"{changed} of {folder} changed while half loaded; restore them first"
        )
    _load_claim(store, last_claim.name, folder, manifest, iso_times)
    return [last_claim.name]


def _copies(incoming_df: DataFrame, loaded_df: DataFrame) -> set[str]:
    """Find new files whose feed and checksum match a loaded file or a new one that sorts first."""
    dedup_keys = ["feed", "checksum"]
    non_empty_df = incoming_df.filter(col("checksum") != feed_files.EMPTY_CHECKSUM)
    first_files_df = non_empty_df.groupBy(*dedup_keys).agg(
        F.min("file_name").alias("file_name")
    )
    duplicates_df = non_empty_df.join(
        first_files_df.join(loaded_df, dedup_keys, "left_anti"),
        "file_name",
        "left_anti",
    )
    return {name for (name,) in duplicates_df.select("file_name").collect()}


def load_stated(
    folder: str,
    manifest: Manifest,
    store: Store,
    delivery: str | None = None,
    iso_times: bool = False,
    skip_duplicates: bool = False,
) -> DataFrame:
    """Load the manifest's files not yet loaded for ``delivery``; report on all files in ``folder``.

    The delivery name defaults to the folder name. ``status`` is ``loaded``, ``already_loaded``,
    ``refused`` for a known file with different content or a different feed, or ``unstated`` for a
    file not in the manifest. A rejected file writes nothing and does not block other files.
    ``rows_added`` and ``lines_quarantined`` count what this run wrote. Raises ``DeliveryError``,
    and writes nothing, if a file in the manifest is missing.

    With ``skip_duplicates``, a new file is skipped with status ``copy`` if its feed has loaded the
    same lines from any file of any delivery. Among identical new files, the first by name is
    loaded. Empty files never count as duplicates.
    """
    spark = store.spark
    claims_table = _get_claimed_files_table(store)
    loaded_table = loaded_files(store)
    delivery = delivery or folder.rstrip("/").rpartition("/")[2]
    unlisted_files = feed_files.find_unlisted_files(spark, folder, manifest)
    completed_claims = _resume_pending_claim(store, iso_times)

    feed_by_file = {name: feed for feed, names in manifest.items() for name in names}
    loaded_df = loaded_table.read_or_empty().filter(col("delivery") == delivery)
    loaded_df = loaded_df.selectExpr("file_name", "struct(feed, checksum) AS known")
    incoming_df = feed_files.file_checksums(spark, folder, list(feed_by_file))
    statuses, new_files = [(None, name, "unstated") for name in unlisted_files], {}
    for name, checksum, previous in incoming_df.join(
        loaded_df, "file_name", "left"
    ).collect():
        status = (
            "already_loaded"
            if previous == (feed_by_file[name], checksum)
            else "refused"
        )
        if previous is None:
            status, new_files[name] = "loaded", (
                delivery,
                feed_by_file[name],
                name,
                checksum,
                folder,
            )
        elif status == "refused":
            log.warning(
                "refused %s of delivery %s: it was loaded as another file",
                name,
                delivery,
            )
        statuses.append((feed_by_file[name], name, status))
    if new_files and skip_duplicates:
        duplicates = _copies(
            create_local_df(spark, new_files.values(), claims_table.schema),
            loaded_table.read_or_empty(),
        )
        new_files = {
            name: file for name, file in new_files.items() if name not in duplicates
        }
        statuses = [
            (feed, name, "copy" if name in duplicates else file_status)
            for feed, name, file_status in statuses
        ]
    if new_files:
        claim_name = claims_table.next_name("stated")
        claims_table.append(
            create_local_df(spark, new_files.values(), claims_table.schema).coalesce(1),
            claim_name,
        )
        pending_manifest = {
            feed: sorted(new_files.keys() & names) for feed, names in manifest.items()
        }
        _load_claim(store, claim_name, folder, pending_manifest, iso_times)
        completed_claims.append(claim_name)
        limit_batches(claims_table)
        limit_batches(loaded_table)
    return _build_report(
        store,
        delivery,
        create_local_df(spark, statuses, _STATUS_SCHEMA),
        completed_claims,
    )


def _build_report(
    store: Store, delivery: str, statuses_df: DataFrame, claim_names: list[str]
) -> DataFrame:
    loaded_table = loaded_files(store)
    loaded_df = union_all(
        [loaded_table.read_or_empty([]), *map(loaded_table.read_batch, claim_names)]
    )
    counts_df = loaded_df.filter(col("delivery") == delivery).select(
        "file_name", *_COUNT_COLUMN_TYPES
    )
    status_expr = "IF(rows_added IS NULL, status, 'loaded') AS status"
    joined_df = statuses_df.join(counts_df, "file_name", "left")
    report_df = joined_df.selectExpr(
        "feed", "file_name", status_expr, *_COUNT_COLUMN_TYPES
    )
    # Collect the report (one row per file) so it stays valid if later loads move its source data.
    return create_local_df(
        store.spark,
        report_df.fillna(0).collect(),
        extend_schema(_STATUS_SCHEMA, **_COUNT_COLUMN_TYPES),
    )


def load_deliveries(
    folders: Mapping[str, str],
    store: Store,
    iso_times: bool = False,
    skip_duplicates: bool = False,
) -> DataFrame:
    """Run ``load_stated`` on each delivery's folder, inferring the manifest from the file names.

    Returns one ``REPORT_SCHEMA`` row per file. A file whose name matches no feed is ``unstated``.
    Raises ``DeliveryError``, and writes nothing, if a folder is missing or empty.
    """
    if missing_folders := [
        path for path in folders.values() if not files.has_data(store.spark, path)
    ]:
        raise DeliveryError(f"there are no files in {missing_folders}")
    reports = {}
    for delivery, folder in folders.items():
        manifest = feed_files.infer_manifest(store.spark, folder)
        reports[delivery] = load_stated(
            folder, manifest, store, delivery, iso_times, skip_duplicates
        )
    return (
        union_with_label(reports, "delivery")
        if reports
        else create_local_df(store.spark, [], REPORT_SCHEMA)
    )
