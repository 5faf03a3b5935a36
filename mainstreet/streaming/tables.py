"""Streaming jobs that incrementally maintain the tables and the published tips.

Each job takes an input stream and a target store, and returns a writer for ``runner.start``.
Results do not depend on batch boundaries, arrival order or restarts. Small batches are compacted
as they accumulate, so the directory count per output stays bounded in long-running jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from mainstreet.frames import cached
from mainstreet.jobs import compaction, load, publish
from mainstreet.jobs.key_index import KeyIndex, find_missing_parent_keys
from mainstreet.operators import feeds
from mainstreet.operators.skew import skew_join
from mainstreet.schema import BIGINT, TABLES, TEXT, TIME, ForeignKey, extend_schema
from mainstreet.sources import files
from mainstreet.sources.store import Store, Table
from mainstreet.streaming.keyed import KeyedTable
from mainstreet.streaming.runner import for_each_batch

# A business never seen in a feed has null version columns, so it sorts as the oldest version.
CURRENT_BUSINESS = KeyedTable(
    "current_business",
    extend_schema(TABLES["business"], received_at=TIME, line_id=BIGINT),
    keys=["business_id"],
    version=feeds.LINE_ORDER,
)


def load_feeds(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Append valid feed lines to the eight tables with source file lineage; quarantine the rest."""

    def process_batch(batch_df: DataFrame, batch_name: str, _batch_id: int) -> None:
        load.load_delivery(batch_df, store, batch_name, trace=True)
        compaction.limit_store_batches(store)

    return for_each_batch(lines, store, "load_feeds", process_batch)


def upsert_businesses(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Seed ``CURRENT_BUSINESS`` from the business table, then upsert the latest record per id."""
    CURRENT_BUSINESS.table(store).create(store.read("business"))

    def process_batch(batch_df: DataFrame, batch_name: str, _batch_id: int) -> None:
        CURRENT_BUSINESS.merge(
            store, feeds.latest_lines(batch_df, "business_id"), batch_name
        )

    parsed_df = feeds.parse_feed(lines, feeds.BUSINESS)
    return for_each_batch(parsed_df, store, "upsert_businesses", process_batch)


def append_unique_checkins(checkins: DataFrame, store: Store) -> DataStreamWriter:
    """Append check-ins to the check-in table, deduplicated by business and timestamp.

    Duplicates can arrive arbitrarily late, so no watermark applies. The stream is stateless and
    instead uses the table's key index, which reads only the dates in each batch. Check-ins loaded
    from other sources are preserved, and their keys are not appended again.
    """
    table = store.copy_from_base("checkin")
    index = KeyIndex(store, "checkin")

    def process_batch(batch_df: DataFrame, batch_name: str, _batch_id: int) -> None:
        if not table.has(batch_name):
            table.append(index.unseen(batch_df), batch_name)
        # Refresh before compacting so the index does not have to scan the compacted files.
        index.refresh()
        compaction.limit_batches(table)

    return for_each_batch(checkins, store, "unique_checkins", process_batch)


def collections_folder(store: Store) -> str:
    """Return the output directory of ``publish_checked_tips``."""
    return f"{store.root}/collections"


def refused_tips(store: Store) -> Table:
    """Return the table of rejected tips, where ``status`` identifies the violated foreign key."""
    return store.table("refused_tips", extend_schema(TABLES["tip"], status=TEXT))


def publish_checked_tips(tips: DataFrame, store: Store) -> DataStreamWriter:
    """Publish tips with a known business and user as null-free documents; reject the rest."""
    collection = publish.TIP.folder(store.spark, collections_folder(store))
    files.make_folder(store.spark, collection.path)
    status_expr = "IF(no_business, 'unknown_business', IF(no_user, 'unknown_user', NULL)) AS status"
    foreign_keys = {
        "no_business": ForeignKey("tip", "business_id", "business", "business_id"),
        "no_user": ForeignKey("tip", "user_id", "user_table", "user_id"),
    }

    def process_batch(batch_df: DataFrame, batch_name: str, _batch_id: int) -> None:
        flagged_df = batch_df
        for flag, fk in foreign_keys.items():
            missing_df = find_missing_parent_keys(batch_df, fk, store).withColumn(
                flag, lit(True)
            )
            flagged_df = skew_join(
                flagged_df, missing_df, [fk.column], "left", like=batch_df
            )
        with cached(
            flagged_df.selectExpr(*batch_df.columns, status_expr)
        ) as validated_df:
            collection.append(validated_df.filter("status IS NULL"), batch_name)
            refused_tips(store).append(
                validated_df.filter("status IS NOT NULL"), batch_name
            )
        compaction.limit_collection_batches(collection)
        compaction.limit_batches(refused_tips(store))

    return for_each_batch(tips, store, "checked_tips", process_batch)
