"""Streaming jobs: final tables equal their batch definitions, across stops, restarts and replays."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from voltide.operators.clean import clean_bars, latest_versions
from voltide.operators.corrections import batch_folders, upsert_bars
from voltide.plans import bars_sql as B
from voltide.plans import evaluation_sql as E
from voltide.plans import features_sql as FS
from voltide.sources.bars import BAR_COLUMNS, read_raw_bars
from voltide.streaming import bars as SB
from voltide.streaming import predictions as SP
from voltide.streaming import trades as ST
from voltide.streaming.common import file_stream, glob_of
from voltide.workspace import table_path

TD = ["ticker", "date"]


def test_glob_of_single_and_many():
    assert glob_of(["/a/b/x.parquet"]) == "/a/b/{x.parquet}"
    assert glob_of(["/a/b/x.parquet", "/a/b/y.parquet"]) == "/a/b/{x.parquet,y.parquet}"


def test_stream_jobs_match_batch_sql(spark, sf_dir):
    con = duck_for(sf_dir)
    assert_same_rows(SB.stream_clean_bars_job(spark, sf_dir), con, B.UPSERT_BAR_CORRECTIONS_SQL, TD)
    assert_same_rows(SB.stream_market_context_job(spark, sf_dir), con, FS.STREAM_MARKET_CONTEXT_SQL, TD)
    assert_same_rows(SB.stream_feature_updates_job(spark, sf_dir), con, FS.INCREMENTAL_FEATURE_REFRESH_SQL, TD)
    assert_same_rows(ST.stream_trades_to_bars_job(spark, sf_dir), con, B.RESAMPLE_TRADES_HOURLY_SQL, TD)
    assert_same_rows(SP.stream_confusion_counts_job(spark, sf_dir), con, E.STREAM_CONFUSION_COUNTS_SQL, ["model", "actual", "predicted"])


def _land(spark, df, folder, name):
    """Append one landing file to the landing folder, as an arriving batch would."""
    df.coalesce(1).write.mode("append").parquet(folder)


def test_clean_stream_resumes_after_restart(spark, sf_dir):
    raw = spark.read.parquet(table_path(sf_dir, "raw_bars"))
    fixes = spark.read.parquet(table_path(sf_dir, "bar_corrections"))
    cut = raw.agg(F.percentile_approx("seq", 0.5)).first()[0]
    root = tempfile.mkdtemp(prefix="stream-restart-")
    landing = f"{root}/landing"
    target, checkpoint = f"{root}/table", f"{root}/checkpoint"
    # First run sees the early half of the landings only.
    _land(spark, raw.filter(F.col("seq") <= cut), landing, "part-1")
    SB.stream_clean_bars(spark, SB.typed_bars(file_stream(spark, [landing])), target, checkpoint)
    # The job stops; later landings and the corrections arrive; a second run resumes.
    _land(spark, raw.filter(F.col("seq") > cut), landing, "part-2")
    _land(spark, fixes, landing, "part-3")
    out = SB.stream_clean_bars(spark, SB.typed_bars(file_stream(spark, [landing])), target, checkpoint)
    assert_same_rows(out, duck_for(sf_dir), B.UPSERT_BAR_CORRECTIONS_SQL, TD)
    # A run with nothing new changes nothing.
    again = SB.stream_clean_bars(spark, SB.typed_bars(file_stream(spark, [landing])), target, checkpoint)
    assert again.count() == out.count()


def test_small_files_share_a_batch(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="small-files-")
    fixes = spark.read.parquet(table_path(sf_dir, "bar_corrections"))
    fixes.repartition(6).write.parquet(f"{root}/landing")
    out = SB.stream_clean_bars(spark, SB.typed_bars(file_stream(spark, [f"{root}/landing"])), f"{root}/table", f"{root}/checkpoint")
    assert out.count() == clean_bars(read_raw_bars(spark, table_path(sf_dir, "bar_corrections"))).count()
    assert len(batch_folders(spark, f"{root}/table")) == 1


def test_feature_stream_updates_its_state_once(spark, monkeypatch):
    """Each landing counts once in the stream's state, however often a micro-batch is used."""
    root = tempfile.mkdtemp(prefix="state-once-")
    # Made up for this test: 90 sessions of two tickers.
    rows = spark.range(180).select(
        F.col("id").alias("seq"), F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(int(id div 2))").alias("date"), F.concat(F.lit("T"), F.col("id") % 2).alias("ticker"),
        *[(F.col("id") % 7 + 10.0).alias(c) for c in ("open", "high", "low", "close", "adj_close")], F.col("id").alias("volume"))
    rows.write.parquet(f"{root}/landing")
    progress = []

    def run(writer, checkpoint):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        progress.extend(query.recentProgress)

    monkeypatch.setattr(SB, "run_to_end", run)
    out = SB.stream_feature_updates(spark, SB.typed_bars(file_stream(spark, [f"{root}/landing"])), f"{root}/out")
    assert out.count() == 180
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in progress if p["numInputRows"]) == 180


def test_replayed_batch_merges_to_same_table(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="replay-")
    target = f"{root}/table"
    raw = read_raw_bars(spark, table_path(sf_dir, "raw_bars"))
    batch = latest_versions(read_raw_bars(spark, table_path(sf_dir, "bar_corrections")))
    upsert_bars(spark, target, clean_bars(raw))
    once = sorted(map(tuple, upsert_bars(spark, target, batch).collect()), key=str)
    twice = sorted(map(tuple, upsert_bars(spark, target, batch).collect()), key=str)
    assert once == twice


def test_trade_stream_counts_late_copy_once(spark):
    """A repeated print landing in a later file, and a late print, each count once in their hour."""
    rows = [
        (1, "2024-03-01 10:05:00", "AAA", 10.0, 5),
        (2, "2024-03-01 10:30:00", "AAA", 12.0, 1),
        (3, "2024-03-01 11:10:00", "AAA", 11.0, 2),
    ]
    late = [
        (2, "2024-03-01 10:30:00", "AAA", 12.0, 1),
        (4, "2024-03-01 10:59:00", "AAA", 9.0, 3),
        (5, "2024-03-01 10:59:00", "AAA", float("nan"), 3),
    ]
    schema = "trade_id bigint, ts string, ticker string, price double, size bigint"
    root = tempfile.mkdtemp(prefix="trades-")
    landing = f"{root}/landing"

    def land(data, name):
        df = spark.createDataFrame(data, schema).withColumn("ts", F.to_timestamp_ntz("ts"))
        _land(spark, df, landing, name)

    land(rows, "part-1")
    ST.stream_trades_to_bars(spark, file_stream(spark, [landing]), f"{root}/out")
    land(late, "part-2")
    out = ST.stream_trades_to_bars(spark, file_stream(spark, [landing]), f"{root}/out")
    got = {r["date"].hour: (r["open"], r["high"], r["low"], r["close"], r["volume"]) for r in out.collect()}
    assert got == {10: (10.0, 12.0, 9.0, 9.0, 9), 11: (11.0, 11.0, 11.0, 11.0, 2)}
    assert list(out.columns) == BAR_COLUMNS


def test_stream_scores_equal_batch_scores_of_saved_models(spark, sf_dir):
    from voltide.operators.market import join_index
    from voltide.plans.baselines import saved_models
    from voltide.plans.features import model_ready_rows
    from voltide.plans.market import index_context
    from voltide.settings import MODEL_FEATURES
    from voltide.sources.bars import ntz_literal

    streamed = SB.stream_score_bars_job(spark, sf_dir)
    fitted = saved_models(spark, sf_dir)
    landed = read_raw_bars(spark, table_path(sf_dir, "raw_bars")).unionByName(read_raw_bars(spark, table_path(sf_dir, "bar_corrections")))
    ready = model_ready_rows(join_index(clean_bars(landed), index_context(spark, sf_dir)))
    ready = ready.filter(F.col("date") >= ntz_literal(SB.SCORE_FROM))
    rows = ready.select("ticker", "date", F.array(*[F.col(f).cast("double") for f in MODEL_FEATURES]).alias("features"))
    batch = SB.score_rows(fitted, rows)
    def key(r):
        return (r["ticker"], r["date"], r["model"])

    got = sorted(streamed.collect(), key=key)
    want = sorted(batch.collect(), key=key)
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert key(g) == key(w) and g["prediction"] == w["prediction"]
        assert g["probability"] == pytest.approx(w["probability"], abs=1e-12)
        assert sum(g["probability"]) == pytest.approx(1.0, abs=1e-9)
