"""Results that must not depend on file order, the session's time zone, or on what runs next."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from voltide.operators.clean import clean_bars
from voltide.operators.models import fit_forest, predict
from voltide.operators.resample import resample_prints
from voltide.plans import bars
from voltide.plans.baselines import model_matrix
from voltide.sources.bars import read_raw_bars
from voltide.streaming.common import file_stream
from voltide.streaming.trades import stream_trades_to_bars
from voltide.workspace import table_path

BAR = "date timestamp_ntz, ticker string, open double, high double, low double, close double, volume double"


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_trade_stream_takes_files_in_any_order(spark, sf_dir):
    prints = spark.read.parquet(table_path(sf_dir, "trade_prints"))
    root = tempfile.mkdtemp(prefix="any-order-")
    prints.repartition(3, "trade_id").write.parquet(f"{root}/in")
    streamed = stream_trades_to_bars(spark, file_stream(spark, [f"{root}/in"]), f"{root}/out")
    assert rows_of(streamed) == rows_of(resample_prints(prints))


def test_results_stay_readable_after_other_jobs(spark, sf_dir):
    first = bars.clean_bars_job(spark, sf_dir)
    before = first.count()
    bars.bars_summary_job(spark, sf_dir).collect()
    assert len(first.collect()) == before


def test_forest_is_the_same_on_rebuilt_input(spark, sf_dir):
    def scores(parts):
        matrix = model_matrix(spark, sf_dir).repartition(parts)
        return rows_of(predict(fit_forest(matrix, trees=5, depth=4), matrix.where("split = 'test'"), keep=("ticker", "date")))

    assert scores(3) == scores(7)


def test_bars_without_arrival_number_and_with_nan_volume(spark):
    # The second landing of the key revises its close; the last bar has no volume.
    path = tempfile.mkdtemp(prefix="no-seq-") + "/bars"
    rows = [("2024-01-02", "A", 1.0, 2.0, 1.0, 1.5, 10.0), ("2024-01-02", "A", 1.0, 2.0, 1.0, 1.7, 10.0), ("2024-01-03", "A", 1.0, 2.0, 1.0, 1.5, float("nan"))]
    table = spark.createDataFrame(rows, BAR.replace("timestamp_ntz", "string")).withColumn("date", F.to_timestamp_ntz("date"))
    table.coalesce(1).write.parquet(path)
    assert [(r.close, r.volume) for r in clean_bars(read_raw_bars(spark, path)).collect()] == [(1.7, 10)]


def test_hours_do_not_shift_when_the_session_zone_changes_its_clocks(spark):
    times = ["2023-03-12 01:59:59", "2023-03-12 02:30:00", "2023-03-12 03:10:00", "2023-11-05 01:30:00", "2023-11-05 02:30:00"]
    prints = spark.createDataFrame([(i, t, "A", 1.0, 1) for i, t in enumerate(times)], "trade_id long, t string, ticker string, price double, size long")
    prints = prints.withColumn("ts", F.to_timestamp_ntz("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hours = sorted(r.date.strftime("%m-%d %H:%M") for r in resample_prints(prints).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == ["03-12 01:00", "03-12 02:00", "03-12 03:00", "11-05 01:00", "11-05 02:00"]
