"""Laws of the cleaning and feature operators over the landed test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from voltide.operators.clean import clean_bars
from voltide.operators.features import add_features
from voltide.sources.bars import read_raw_bars
from voltide.workspace import table_path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    raw = read_raw_bars(spark, table_path(odd_dir, "raw_bars"))
    one = clean_bars(raw.repartition(1))
    many = clean_bars(raw.repartition(7, "seq"))
    assert _rows(one) == _rows(many)
    assert _rows(add_features(one)) == _rows(add_features(many.repartition(5)))


def test_changing_a_bar_moves_only_later_rows_and_earlier_labels(spark, sf_dir):
    clean = clean_bars(read_raw_bars(spark, table_path(sf_dir, "raw_bars"))).filter(F.col("ticker").isNotNull())
    ticker = clean.groupBy("ticker").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "ticker").first()["ticker"]
    dates = [r["date"] for r in clean.filter(F.col("ticker") == ticker).select("date").orderBy("date").collect()]
    day = dates[len(dates) // 2]
    changed = clean.withColumn("close", F.when((F.col("ticker") == ticker) & (F.col("date") == day), F.col("close") * 1.5).otherwise(F.col("close")))
    before = {(r["ticker"], r["date"]): r for r in add_features(clean).collect()}
    after = {(r["ticker"], r["date"]): r for r in add_features(changed).collect()}
    assert before.keys() == after.keys()
    pos = {d: i for i, d in enumerate(dates)}
    trailing = ["log_return", "rv_10", "rv_20", "rv_60", "vol_mean_10", "vol_std_10", "vol_mean_20", "vol_std_20"]
    for key, b in before.items():
        a = after[key]
        if key[0] != ticker or key[1] < day:
            assert [a[c] for c in trailing] == [b[c] for c in trailing]
        if key[0] != ticker or pos[key[1]] < pos[day] - 5:
            assert a["fwd_rv_5"] == b["fwd_rv_5"]
    assert after[(ticker, day)]["log_return"] != before[(ticker, day)]["log_return"]
