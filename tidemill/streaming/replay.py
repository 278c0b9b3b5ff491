"""Replay stored data through a streaming job, as in a backfill."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemill.operators.partitioning import FULL_TASK_BYTES, input_bytes
from tidemill.sources.log_store import LogStore
from tidemill.sources.tables import SCHEMAS, read_table, table_path
from tidemill.workspace import resolve_hadoop_path, new_temp_path, short_lived_tables

AVAILABLE_NOW_TRIGGER = {"availableNow": True}
# RocksDB keeps state on executor disks rather than on the heap; changelog checkpointing uploads only the changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession, input_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay an input table as a stream of about ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into a temporary copy.
    """
    source_df = read_table(spark, input_dir, table)
    path = table_path(input_dir, table)
    num_files = len(source_df.inputFiles())
    if num_files < num_batches:
        path = new_temp_path(spark, f"{table}-replay")
        num_files = num_batches * math.ceil(
            max(1, input_bytes(source_df)) / FULL_TASK_BYTES
        )
        source_df.repartition(num_files).write.parquet(path)
    return read_parquet_stream(spark, path, table, math.ceil(num_files / num_batches))


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    store: LogStore,
    table: str,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that maintains ``table`` by calling ``batch_handler(batch_df, batch_id)`` for each micro-batch.

    Offsets and state are checkpointed in the store. After a restart the last batch may be replayed with the same ID,
    so ``batch_handler`` must use the batch ID as its write version.
    """
    checkpoint_dir = f"{store.root}/_progress/{table}"
    file_system, checkpoint_path = resolve_hadoop_path(store.spark, checkpoint_dir)
    # A new stream would mistake another job's versions for its own committed batches and skip its first batches.
    if store.exists(table) and not file_system.exists(checkpoint_path):
        raise FileExistsError(
            f"{table!r} in {store.root} was not written by this stream"
        )

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_batch_with_cleanup
    )
    # A query copies the session config on start, so set the defaults temporarily without overriding explicit settings.
    conf = stream_df.sparkSession.conf
    temp_settings = {
        name: value
        for name, value in STATE_SETTINGS.items()
        if conf.get(name, None) is None
    }
    try:
        for name, value in temp_settings.items():
            conf.set(name, value)
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    finally:
        for name in temp_settings:
            conf.unset(name)
