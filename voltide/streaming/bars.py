"""Streaming jobs over bar landings: clean bars, market context, features and scores kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.functions.columns import is_valid_bar
from voltide.operators import clean
from voltide.operators.corrections import BAR_KEYS, DELETED, merge_keyed, read_keyed, upsert_bars
from voltide.operators.features import drop_missing, features_near
from voltide.operators.market import join_index
from voltide.operators import models
from voltide.plans.features import refresh_features, removed_rows
from voltide.plans.market import index_context
from voltide.settings import MODEL_FEATURES
from voltide.sources.bars import BAR_COLUMNS, ntz_literal, typed_bars
from voltide.sources.sinks import write_and_read
from voltide.streaming.common import STATE_VERSION, file_stream, foreach_batch, run_to_end
from voltide.workspace import output_path, table_path

SCORE_KEYS = ["ticker", "date", "model"]
SCORE_COLUMNS = [*SCORE_KEYS, "prediction", "probability"]

# Bars are scored from this session on.
SCORE_FROM = "2022-01-01 00:00:00"


def landed_bars(spark: SparkSession, data_dir: str, tables=("raw_bars", "bar_corrections")) -> DataFrame:
    """Landings of ``tables`` as one typed stream."""
    return typed_bars(file_stream(spark, [table_path(data_dir, t) for t in tables]))


def latest_landings(stream: DataFrame) -> DataFrame:
    """Running latest landing per (stripped ticker, date), kept in the state store; emits changed keys."""
    return clean.latest_versions(stream)


def stream_clean_bars(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep ``target`` equal to cleaning every landing seen so far."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_bars(spark, target, batch, batch_id)

    run_to_end(foreach_batch(merge, latest_landings(stream)), checkpoint)
    return read_keyed(spark, target, BAR_KEYS)


def stream_clean_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars kept current from raw landings followed by corrections, across restarts."""
    base = output_path(spark, data_dir, f"streams/{STATE_VERSION}/clean_bars")
    return stream_clean_bars(spark, landed_bars(spark, data_dir), f"{base}/table", f"{base}/checkpoint")


def stream_market_context(spark: SparkSession, stream: DataFrame, index: DataFrame, base: str) -> DataFrame:
    """Keep clean bars and their index context current; only the keys of each micro-batch are joined."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        joined = join_index(batch.select(*BAR_COLUMNS, (~is_valid_bar()).alias(DELETED)), index)
        merge_keyed(spark, f"{base}/merged", joined, BAR_KEYS, batch_id)

    run_to_end(foreach_batch(merge, latest_landings(stream)), f"{base}/checkpoint")
    return read_keyed(spark, f"{base}/merged", BAR_KEYS)


def stream_market_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars joined to the index context of their date while landings stream in."""
    base = output_path(spark, data_dir, f"streams/{STATE_VERSION}/market_context")
    index = write_and_read(spark, index_context(spark, data_dir), f"{base}/index", order_by=None)
    return stream_market_context(spark, landed_bars(spark, data_dir), index, base)


def stream_feature_updates(spark: SparkSession, stream: DataFrame, base: str) -> DataFrame:
    """Keep features current: each micro-batch recomputes only the rows near the bars it changes."""
    clean_target, feature_target = f"{base}/clean", f"{base}/features"

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Stored, since each further use of a stream's batch reads and updates the state again.
        batch = write_and_read(spark, batch, f"{base}/landings", order_by=None)
        current = upsert_bars(spark, clean_target, batch, batch_id)
        refresh_features(spark, feature_target, current, batch, batch_id)

    run_to_end(foreach_batch(merge, latest_landings(stream)), f"{base}/checkpoint")
    return read_keyed(spark, feature_target, BAR_KEYS)


def stream_feature_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing features and forward labels kept current as bars and corrections stream in."""
    base = output_path(spark, data_dir, f"streams/{STATE_VERSION}/features")
    return stream_feature_updates(spark, landed_bars(spark, data_dir), base)


def score_rows(fitted: dict, rows: DataFrame) -> DataFrame:
    """Scores of every fitted model for feature rows with a ``features`` array."""
    parts = [models.predict(m, rows, keep=("ticker", "date")).withColumn("model", F.lit(name)) for name, m in fitted.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*SCORE_COLUMNS)


def stream_score_bars(spark: SparkSession, stream: DataFrame, index: DataFrame, fitted: dict, base: str, score_from: str = SCORE_FROM) -> DataFrame:
    """Score every model-ready bar from ``score_from`` on; scores near a changed bar are computed again."""
    clean_target, score_target = f"{base}/clean", f"{base}/scores"
    names = F.explode(F.array(*[F.lit(name) for name in fitted])).alias("model")

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Stored, since each further use of a stream's batch reads and updates the state again.
        batch = write_and_read(spark, batch, f"{base}/landings", order_by=None)
        current = upsert_bars(spark, clean_target, batch, batch_id)
        near = write_and_read(spark, join_index(features_near(current, batch), index).where(F.col("date") >= ntz_literal(score_from)), f"{base}/near", order_by=None)
        rows = drop_missing(near, MODEL_FEATURES).select("ticker", "date", F.array(*[F.col(f).cast("double") for f in MODEL_FEATURES]).alias("features"))
        reached = near.select(*BAR_KEYS).union(batch.where(F.col("ticker").isNotNull()).select(*BAR_KEYS)).select(*BAR_KEYS, names)
        merge_keyed(spark, score_target, removed_rows(score_rows(fitted, rows), reached), SCORE_KEYS, batch_id)

    run_to_end(foreach_batch(merge, latest_landings(stream)), f"{base}/checkpoint")
    return read_keyed(spark, score_target, SCORE_KEYS)


def stream_score_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars scored by the saved baseline models as soon as they carry every model feature."""
    from voltide.plans.baselines import saved_models

    fitted = saved_models(spark, data_dir)
    base = output_path(spark, data_dir, f"streams/{STATE_VERSION}/scores")
    index = write_and_read(spark, index_context(spark, data_dir), f"{base}/index", order_by=None)
    return stream_score_bars(spark, landed_bars(spark, data_dir), index, fitted, base)

