"""Table sinks: overwrite-and-read-back Parquet tables and JSON reports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] | None = ("ticker", "date"),
    partition_by: Sequence[str] | None = None,
) -> None:
    """Overwrite the Parquet table at ``path``.

    With ``order_by`` the table is written in that order (nulls last) through a
    range-partitioned sort, so the files hold consecutive key ranges; with
    ``partition_by`` each partition folder is sorted on its own.
    """
    out = df
    if order_by:
        keys = [F.col(c).asc_nulls_last() for c in order_by]
        out = out.sortWithinPartitions(*keys) if partition_by else out.orderBy(*keys)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    order_by: Sequence[str] | None = ("ticker", "date"),
) -> DataFrame:
    """Write ``df`` to a new folder under ``path`` and return the written table, which also cuts the lineage.

    Every run writes beside the earlier ones, so a result stays readable while later or concurrent runs write theirs.
    """
    path = f"{path}/run-{uuid.uuid4().hex}"
    write_table(df, path, order_by)
    return spark.read.parquet(path)


# Bytes per bucket to aim for in stored series, and the number of buckets at most.
BUCKET_BYTES = 256 * 2**20
MAX_BUCKETS = 4_096


def write_series(spark: SparkSession, df: DataFrame, path: str, key: str = "ticker", order: str = "date", buckets: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder under ``path``, bucketed by ``key`` and sorted, and return the stored table.

    Windows, groupings and joins by ``key`` over the result need no shuffle, however often it is read.  The number of
    buckets follows the size that Spark estimates for ``df``, unless it is given.
    """
    if buckets is None:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        buckets = max(8, min(MAX_BUCKETS, size // BUCKET_BYTES))
    name = f"series_{uuid.uuid4().hex}"
    # One task per bucket, so that each is one file.
    dealt = df.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).sortBy(key, order).option("path", f"{path}/{name}").saveAsTable(name)
    return spark.table(name)


def write_json(df: DataFrame, path: str) -> None:
    """One JSON object per row, in a single file of an overwritten folder; meant for small reports."""
    df.coalesce(1).write.mode("overwrite").json(path)
