"""Confusion counts kept current while predictions are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators.corrections import DELETED, merge_keyed, read_keyed
from voltide.streaming.common import STATE_VERSION, file_stream, foreach_batch, run_to_end
from voltide.workspace import output_path, table_path

CELL = ["model", "actual", "predicted"]
COUNT_COLUMNS = [*CELL, "n"]


def stream_confusion_counts(spark: SparkSession, preds: DataFrame, base: str) -> DataFrame:
    """Running (model, actual, predicted) counts in the state store, merged into a keyed table per micro-batch."""
    counts = (
        preds.filter(F.col("regime").isNotNull())
        .groupBy("model", F.col("regime").alias("actual"), F.col("prediction").alias("predicted"))
        .agg(F.count("*").alias("n"))
    )
    target = f"{base}/counts"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(spark, target, batch.select(*COUNT_COLUMNS, F.lit(False).alias(DELETED)), CELL, batch_id)

    run_to_end(foreach_batch(merge, counts), f"{base}/checkpoint")
    return read_keyed(spark, target, CELL)


def stream_confusion_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-model confusion counts over the prediction log, kept current across restarts."""
    base = output_path(spark, data_dir, f"streams/{STATE_VERSION}/confusion")
    return stream_confusion_counts(spark, file_stream(spark, [table_path(data_dir, "regime_predictions")]), base)
