"""Buckets of any length against plain date arithmetic, and intervals that aren't understood."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from voltide.functions.clock import clock_trunc, common_interval, in_zone, parse_interval
from voltide.operators.resample import resample_bars

TIMES = [datetime(2023, 3, 12, 2, 30), datetime(2024, 2, 29, 23, 59, 59), datetime(2024, 3, 1), datetime(1969, 12, 31, 10, 29), datetime(2023, 11, 5, 1, 44, 59)]


def begun(t: datetime, interval: str) -> datetime:
    midnight = datetime(t.year, t.month, t.day)
    minutes = {"5m": 5, "5 minutes": 5, "minute": 1, "90m": 90, "7m": 7, "1h": 60}
    if interval in minutes:
        length = timedelta(minutes=minutes[interval])
        return midnight + (t - midnight) // length * length
    if interval in ("1d", "24h"):
        return midnight
    if interval == "1wk":
        return midnight - timedelta(days=t.weekday())
    return datetime(t.year, (t.month - 1) // 3 * 3 + 1, 1)


@pytest.mark.parametrize("interval", ["5m", "5 minutes", "minute", "90m", "7m", "1h", "1d", "24h", "1wk", "3mo", "quarter"])
@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_buckets_begin_where_plain_arithmetic_says(spark, interval, zone):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TIMES)], "i int, t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = {r.i: r.b for r in rows.select("i", clock_trunc(interval, "t").alias("b")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {i: begun(t, interval) for i, t in enumerate(TIMES)}


@pytest.mark.parametrize("text", ["", "5", "0m", "1x", "fortnight", "25h", "-5m", "m5"])
def test_unknown_intervals_are_errors(text):
    with pytest.raises(ValueError, match="interval"):
        parse_interval(text)


def test_common_buckets_make_up_all_others():
    assert common_interval(["5m", "15m", "1h", "90m", "1d"]) == "300s"
    assert common_interval(["90m", "1h"]) == "1800s" and common_interval(["1wk", "1mo"]) == "86400s"


def test_bars_of_vendor_intervals(spark):
    # Two sessions of half-hour bars whose prices rise by one each time.
    times = [datetime(2024, 1, d, 9, 30) + timedelta(minutes=30 * i) for d in (2, 3) for i in range(4)]
    rows = [(t, "A", p, p + 0.5, p - 0.5, p + 0.1, 1) for p, t in enumerate(times, start=10)]
    bars = spark.createDataFrame([(t, a, float(o), float(h), float(lo), float(c), v) for t, a, o, h, lo, c, v in rows], "date timestamp_ntz, ticker string, open double, high double, low double, close double, volume bigint")
    by = {i: {r.date.strftime("%d %H:%M"): (r.open, r.high, r.low, r.close, r.volume) for r in resample_bars(bars, i).collect()} for i in ("1h", "1d", "90m")}
    assert by["1d"] == {"02 00:00": (10.0, 13.5, 9.5, 13.1, 4), "03 00:00": (14.0, 17.5, 13.5, 17.1, 4)}
    assert list(sorted(by["1h"])) == ["02 09:00", "02 10:00", "02 11:00", "03 09:00", "03 10:00", "03 11:00"] and by["1h"]["02 10:00"] == (11.0, 12.5, 10.5, 12.1, 2)
    assert by["90m"]["02 09:00"] == (10.0, 11.5, 9.5, 11.1, 2)


def test_instants_of_the_repeated_autumn_hour_stay_apart(spark):
    rows = spark.sql("SELECT timestamp_ntz'2023-11-05 05:30:00' AS t UNION ALL SELECT timestamp_ntz'2023-11-05 06:30:00'")
    assert {r[0].hour for r in rows.select(in_zone(F.col("t"), "America/New_York")).collect()} == {1}
    assert {r[0].hour for r in rows.select(in_zone(F.col("t"), "UTC")).collect()} == {5, 6}
