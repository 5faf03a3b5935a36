"""Helpers for starting streaming queries and backfilling them from stored tables."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from mainstreet.frames import estimate_plan_bytes
from mainstreet.sources import files
from mainstreet.sources.scratch import scratch_path, scratch_scope
from mainstreet.sources.store import Store

StreamJob = Callable[[DataFrame, Store], DataStreamWriter]

# State grows with the data, so use RocksDB to keep it on disk and off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Target input size per state partition during a backfill.
STATE_SHARE_BYTES = 1 << 30

_start_lock = threading.Lock()


def for_each_batch(
    rows: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, str, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(df, batch_name, batch_id)`` per micro-batch.

    After a crash, Spark replays the last batch under the same name, so tables can detect the retry.
    The checkpoint is kept inside the store, so moving the store keeps the two in sync.
    Scratch directories are cleaned up after each batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, f"{name}-{batch_id}", batch_id)

    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .foreachBatch(write_batch)
    )


def advance_state(batch: DataFrame) -> None:
    """Run an already written batch through the no-op sink so its state is committed on replay."""
    batch.write.format("noop").mode("append").save()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    defaults: Mapping[str, str] = STATE_SETTINGS,
) -> StreamingQuery:
    """Start a streaming query, using ``defaults`` for any config not set on the session."""
    # A query copies the session config on start, so the defaults can be unset afterwards.
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def read_inbox(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int = 100 << 30
) -> DataFrame:
    """Read Parquet files from ``folder`` and its subdirectories as a stream."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": batch_bytes}
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **options)
        .parquet(folder)
    )


def catch_up(
    job: StreamJob,
    inbox: str,
    schema: StructType,
    store: Store,
    defaults: Mapping[str, str] = STATE_SETTINGS,
) -> None:
    """Start or resume ``job``, process all available files in ``inbox``, then stop."""
    writer = job(read_inbox(store.spark, inbox, schema), store)
    start(store.spark, writer.trigger(availableNow=True), defaults).awaitTermination()


def backfill(job: StreamJob, rows: DataFrame, store: Store, batches: int = 3) -> None:
    """Replay all ``rows`` of a stored table through ``job``, into a store it has not run against.

    Rows are hash-partitioned into ``batches`` batches, so they arrive out of time order. The job
    stops after each batch and resumes from its checkpoint for the next.
    """
    spark = store.spark
    scratch_dir = scratch_path(spark, "backfill")
    staging_dir = f"{scratch_dir}/waiting"
    inbox = f"{scratch_dir}/inbox"
    batch_col = pmod(xxhash64(spark_partition_id(), "*"), lit(batches))
    rows.withColumn("batch", batch_col).write.partitionBy("batch").parquet(staging_dir)
    files.make_folder(spark, inbox)
    # AQE cannot resize a stateful stage, so derive the partition count from the table size.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_plan_bytes(rows) // STATE_SHARE_BYTES,
    )
    defaults = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)}
    for batch_id in range(batches):
        if files.exists(spark, f"{staging_dir}/batch={batch_id}"):
            files.rename(
                spark, f"{staging_dir}/batch={batch_id}", f"{inbox}/{batch_id}"
            )
        catch_up(job, inbox, rows.schema, store, defaults)
