"""Queries that export documents and report on the output files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, inline

from mainstreet.frames import union_with_label
from mainstreet.functions.arrays import join_sorted
from mainstreet.jobs import publish, refresh
from mainstreet.operators import pruning
from mainstreet.operators.comparing import summarize_differences, diff_rows
from mainstreet.plans._workspace import (
    DELIVERY_TABLE,
    create_empty_store,
    feed_lines,
    create_working_copy,
)
from mainstreet.schema import INTEGER, RATING, TABLES, TEXT, TIME, columns
from mainstreet.sources.json_lines import GZIP
from mainstreet.sources.scratch import materialize, scratch_path
from mainstreet.sources.store import Store

_EVENT = columns(
    review_id=TEXT,
    business_id=TEXT,
    user_id=TEXT,
    stars=RATING,
    useful=INTEGER,
    funny=INTEGER,
    cool=INTEGER,
    compliment_count=INTEGER,
    body=TEXT,
    event_time=TIME,
)
_EVENT_NAMES = {
    "review_text": "body",
    "tip_text": "body",
    "review_date": "event_time",
    "tip_date": "event_time",
    "checkin_date": "event_time",
}


def _export_to_folder(
    spark: SparkSession, data_dir: str, *collections: publish.Collection
) -> str:
    export_dir = scratch_path(spark, "export")
    publish.export(Store(spark, data_dir), export_dir, collections)
    return export_dir


def _publish_to_folder(
    spark: SparkSession, data_dir: str, *collections: publish.Collection
) -> str:
    publish_dir = scratch_path(spark, "collections")
    collections = collections or publish.COLLECTIONS
    export_dir = scratch_path(spark, "export")
    publish.export(Store(spark, data_dir), export_dir, collections, GZIP)
    publish.publish(
        spark, export_dir, publish_dir, collections=collections, compression=GZIP
    )
    return publish_dir


def business_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export business documents with nested categories and read them back."""
    documents_df = publish.BUSINESS.read(
        spark, _export_to_folder(spark, data_dir, publish.BUSINESS)
    )
    return documents_df.select(
        *TABLES["business"].names,
        array_size("categories").alias("category_count"),
        join_sorted("categories").alias("categories"),
    )


def user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export user documents with nested friends and elite years and read them back."""
    documents_df = publish.USERS.read(
        spark, _export_to_folder(spark, data_dir, publish.USERS)
    )
    return documents_df.select(
        *TABLES["user_table"].names,
        array_size("friends").alias("friend_count"),
        join_sorted("friends").alias("friends"),
        array_size("elite").alias("elite_count"),
        join_sorted("elite").alias("elite"),
    )


def flat_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export review, tip and check-in documents and read them back with a common event schema."""
    flat_collections = (publish.REVIEW, publish.TIP, publish.CHECKIN)
    export_dir = _export_to_folder(spark, data_dir, *flat_collections)
    event_dfs = {
        collection.name: collection.read(spark, export_dir)
        .withColumnsRenamed(_EVENT_NAMES)
        .to(_EVENT)
        for collection in flat_collections
    }
    return union_with_label(event_dfs, "collection")


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five collections and count documents and explicit nulls per field."""
    export_dir = _export_to_folder(spark, data_dir, *publish.COLLECTIONS)
    return publish.count_fields(spark, export_dir).drop("value_count")


def publish_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five collections with nulls removed and count the remaining values per field."""
    return publish.count_fields(spark, _publish_to_folder(spark, data_dir)).drop(
        "null_count"
    )


def publish_changed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish businesses and users, merge the pending batch, and republish only the changes."""
    publish_dir = _publish_to_folder(spark, data_dir, *refresh.KEYED_COLLECTIONS)
    lines_df = feed_lines(spark, data_dir)
    store = create_working_copy(spark, data_dir)
    changes_dir = scratch_path(spark, "changes")
    report_df = refresh.publish_changes(
        lines_df, store, DELIVERY_TABLE, publish_dir, changes_dir
    )
    refresh.apply_changes(spark, publish_dir, changes_dir)
    return report_df.withColumn("changed_fields", join_sorted("changed_fields"))


def restore_from_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the tables from the published documents and count rows lost in the round trip."""
    source_store = Store(spark, data_dir)
    restored_store = create_empty_store(spark)
    publish.restore(_publish_to_folder(spark, data_dir), restored_store)
    diff_summaries = {
        name: summarize_differences(
            diff_rows(source_store.read(name), restored_store.read(name))
        )
        for name in TABLES
    }
    return union_with_label(diff_summaries, "table_name")


def prune_nested_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw business documents with nulls removed recursively and list the remaining fields."""
    lines_df = (
        feed_lines(spark, data_dir)
        .filter("feed = 'business'")
        .select("line_id", "raw_line")
    )
    pruned_df = materialize(pruning.prune_json(lines_df, "raw_line"), "pruned")
    pruned_df.select("document").write.text(scratch_path(spark, "pruned-documents"))
    return pruned_df.select("line_id", inline("fields"))
