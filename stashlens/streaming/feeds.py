"""Helpers to read a source table as a stream and process all available micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stashlens.session import preferring
from stashlens.sources.files import Location
from stashlens.sources.published import publish
from stashlens.sources.tables import SourceTable

DEFAULT_NUM_BATCHES = 3

# Session config for the trigger interval, e.g. "5 minutes". If set, streams keep running once caught up.
POLL_INTERVAL = "spark.stashlens.pollInterval"

# Session config for the maximum bytes of input files per batch.
BATCH_BYTES = "spark.stashlens.batchBytes"

_DEFAULT_BATCH_BYTES = 256 << 30
_FEED_FILE_BYTES = 8 << 20
# By default Spark silently skips a new file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "365000d"

# State grows with the number of owners and plans, so it is kept off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_source_stream(
    spark: SparkSession,
    data_dir: str,
    table: SourceTable,
    folder: str,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream a source table with its declared schema, in ``batches`` or more size-limited batches.

    A table stored as a folder is read in place, so a later run picks up new files regardless of
    their modification time. Spark cannot divide a single file between batches, so a single-file
    table is first split under ``folder``.
    """
    path = table.path(data_dir)
    if Location(spark, path).is_file():
        path = _split_file(spark, data_dir, table, folder, batches)
    max_bytes = int(spark.conf.get(BATCH_BYTES, str(_DEFAULT_BATCH_BYTES)))
    # A limit derived from the current backlog would throttle a long-running stream.
    if not spark.conf.get(POLL_INTERVAL, None):
        max_bytes = min(max_bytes, Location(spark, path).size() // batches + 1)
    reader = spark.readStream.schema(table.schema)
    reader = reader.options(maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=max_bytes)
    return reader.parquet(path).select(*table.columns)


def _split_file(
    spark: SparkSession, data_dir: str, table: SourceTable, folder: str, batches: int
) -> str:
    df = table.read_pinned(spark, data_dir, folder)
    split_dir = f"{folder}/feeds/{table.name}"
    if not Location(spark, split_dir).exists():
        batch_bytes = Location(spark, table.path(data_dir)).size() / batches
        num_files = batches * math.ceil(batch_bytes / _FEED_FILE_BYTES)
        publish(
            spark,
            split_dir,
            df.repartitionByRange(num_files, "_metadata.row_index").write.parquet,
        )
    return split_dir


def drain(
    stream: DataFrame,
    folder: str,
    handle_batch: Callable[[DataFrame], None],
    mode: str = "append",
) -> None:
    """Resume from the checkpoint in ``folder``, process all available batches and stop.

    The last batch is replayed after a failure, so ``handle_batch`` must be idempotent.
    """
    drain_with_batch_id(stream, folder, lambda batch, _: handle_batch(batch), mode)


def drain_with_batch_id(
    stream: DataFrame,
    folder: str,
    handle_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Like ``drain``, but also pass the batch ID, which is stable across replays."""
    interval = stream.sparkSession.conf.get(POLL_INTERVAL, None)
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with preferring(stream.sparkSession, _ROCKSDB_STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
