"""Hourly bars kept current from the trade feed, late and repeated prints included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from voltide.functions.clock import clock_trunc
from voltide.operators.corrections import BAR_KEYS, DELETED, merge_keyed, read_keyed
from voltide.operators.resample import PRINT_COLUMNS, resample_prints
from voltide.streaming.common import STATE_VERSION, file_stream, foreach_batch, run_to_end
from voltide.workspace import output_path, table_path


def stream_trades_to_bars(spark: SparkSession, prints: DataFrame, base: str) -> DataFrame:
    """Keep hourly bars current, in whatever order prints arrive.

    Landed prints are kept by day.  Each batch is added to them, and the hours that it touches are built anew
    from all their prints, so nothing is ever too late.  Only earlier prints are searched for these hours.  A repeated
    batch replaces its own prints.
    """
    landed, target = f"{base}/prints", f"{base}/hourly"

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*PRINT_COLUMNS).withColumn("day", F.to_date("ts"))
        path = f"{landed}/batch={batch_id}"
        batch.write.mode("overwrite").partitionBy("day").parquet(path)
        new = spark.read.schema(batch.schema).parquet(path)
        touched = new.select(*PRINT_COLUMNS)
        if batch_id > 0:
            hours = new.select(F.col("ticker").alias("_ticker"), F.col("day").alias("_day"), clock_trunc("hour", "ts").alias("_hour")).distinct()
            earlier = spark.read.schema(StructType([*batch.schema, StructField("batch", LongType())])).parquet(landed).where(F.col("batch") < batch_id)
            same = (F.col("day") == F.col("_day")) & (clock_trunc("hour", "ts") == F.col("_hour")) & F.col("ticker").eqNullSafe(F.col("_ticker"))
            touched = touched.union(earlier.join(hours, same, "left_semi").select(*PRINT_COLUMNS))
        merge_keyed(spark, target, resample_prints(touched).withColumn(DELETED, F.lit(False)), BAR_KEYS, batch_id)

    run_to_end(foreach_batch(merge, prints, "append"), f"{base}/checkpoint-hourly")
    return read_keyed(spark, target, BAR_KEYS)


def stream_trades_to_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars maintained from the trade feed across stops and restarts."""
    base = output_path(spark, data_dir, f"streams/{STATE_VERSION}/trade_bars")
    return stream_trades_to_bars(spark, file_stream(spark, [table_path(data_dir, "trade_prints")]), base)
