"""End-to-end ingestion pipeline from delivered files to published documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainstreet.frames import run_in_parallel, create_local_df, union_with_label
from mainstreet.jobs import audit, load, publish
from mainstreet.jobs.deliveries import read_delivery
from mainstreet.operators.feeds import FEEDS
from mainstreet.schema import BIGINT, FOREIGN_KEYS, PRIMARY_KEYS, TABLES, TEXT, columns
from mainstreet.sources.store import Store

SUMMARY_SCHEMA = columns(stage=TEXT, name=TEXT, row_count=BIGINT)


def ingest(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    delivery: str,
    skip_unmatched: bool = False,
) -> DataFrame:
    """Load the feed files, audit the keys, export and publish; return row counts for each stage.

    Under ``output_folder``, ``tables`` grows with every delivery, while ``reports/DELIVERY``,
    ``exports/DELIVERY`` and ``collections/DELIVERY`` reflect the tables as of this one. Rerunning
    a delivery resumes any unfinished work. The job fails before writing anything if a file name
    matches no feed (unless ``skip_unmatched`` is set) or if a file has changed since the
    delivery's first run.
    """
    table_store = Store(spark, f"{output_folder}/tables")
    report_store = Store(spark, f"{output_folder}/reports/{delivery}")
    exports_folder = f"{output_folder}/exports/{delivery}"
    collections_folder = f"{output_folder}/collections/{delivery}"

    def export_and_publish() -> None:
        publish.export(table_store, exports_folder)
        publish.publish(spark, exports_folder, collections_folder)

    lines_df = read_delivery(table_store, input_folder, delivery, skip_unmatched)
    load.load_delivery(lines_df, table_store, delivery)
    run_in_parallel(
        spark, lambda: audit.audit_keys(table_store, report_store), export_and_publish
    )
    return _build_summary(table_store, report_store, collections_folder)


def _build_summary(
    table_store: Store, report_store: Store, collections_folder: str
) -> DataFrame:
    spark = table_store.spark
    table_dfs = {name: table_store.read(name).select() for name in TABLES}
    collection_dfs = {
        collection.name: spark.read.text(
            f"{collections_folder}/{collection.name}"
        ).select()
        for collection in publish.COLLECTIONS
    }
    stage_dfs = {
        "rejected": load.quarantine(table_store).read().selectExpr("feed", "1L"),
        "table": union_with_label(table_dfs, "name").selectExpr("name", "1L"),
        "bad_keys": report_store.read("key_violations").selectExpr("table_name", "1L"),
        "orphans": report_store.read("orphans").select("child_table", "row_count"),
        "collection": union_with_label(collection_dfs, "name").selectExpr("name", "1L"),
    }
    expected_names = {
        "rejected": [feed.name for feed in FEEDS],
        "table": TABLES,
        "bad_keys": PRIMARY_KEYS,
        "orphans": {key.table for key in FOREIGN_KEYS},
        "collection": collection_dfs,
    }
    zero_counts = [
        (stage, name, 0) for stage, names in expected_names.items() for name in names
    ]
    count_dfs = {stage: df.toDF("name", "row_count") for stage, df in stage_dfs.items()}
    return (
        union_with_label(count_dfs, "stage")
        .unionByName(create_local_df(spark, zero_counts, SUMMARY_SCHEMA))
        .groupBy("stage", "name")
        .agg(F.sum("row_count").alias("row_count"))
    )
