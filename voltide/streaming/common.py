"""Shared pieces of the streaming jobs: file streams and running a query to the end of its input."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


# Version of the streaming state layout; checkpoints of another version are not resumed.
STATE_VERSION = "v4"

# Landed bytes per micro-batch.  Each batch costs several jobs, however few rows it has, so small files share one.
BATCH_BYTES = 2**30

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def glob_of(paths: Sequence[str]) -> str:
    """One glob matching exactly ``paths``: their common folder, then the names in braces."""
    folder = posixpath.commonpath([posixpath.dirname(p.rstrip("/")) for p in paths])
    names = [p.rstrip("/")[len(folder) + 1 :] for p in paths]
    return f"{folder}/{{{','.join(names)}}}"


def file_stream(spark: SparkSession, paths: Sequence[str], bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A Parquet file stream over ``paths`` (files or folders), in micro-batches of about ``bytes_per_batch``.

    The schema is taken from the first path, as streams need a fixed schema.
    """
    schema = spark.read.parquet(paths[0]).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(glob_of(paths))


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source limits allow, then stop.

    State is kept in RocksDB, on the executors' disks, so that it may outgrow their memory.
    """
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def foreach_batch(fn: Callable[[DataFrame, int], None], stream: DataFrame, mode: str = "update") -> DataStreamWriter:
    return stream.writeStream.outputMode(mode).foreachBatch(fn)
