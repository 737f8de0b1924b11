"""Bar tables whose files differ: types, nanosecond dates, missing columns, arrival order and session zones."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from voltide.operators.clean import clean_bars
from voltide.sources.bars import read_raw_bars
from voltide.sources.folders import read_by_types

DAY = datetime(2024, 1, 2)


def save(path, close, volume, date=DAY, unit="us", zone=None, **more):
    path.parent.mkdir(parents=True, exist_ok=True)
    columns = {"date": pa.array([date], pa.timestamp(unit, zone)), "ticker": ["A"], "open": [1.0], "high": [9.0], "low": [0.5], "close": [close], "volume": volume}
    pq.write_table(pa.table(columns | more), path, version="2.6")


def test_folder_of_mixed_types_reads_whole(spark, tmp_path):
    save(tmp_path / "a/bars.parquet", 2.0, [5])
    save(tmp_path / "b/bars.parquet", 3.0, [7.0], datetime(2024, 1, 3), "ns", adj_close=pa.nulls(1, pa.int64()))
    save(tmp_path / "b/more bars.parquet", 4.0, [float("nan")], datetime(2024, 1, 4), adj_close=[1.5])
    save(tmp_path / "c/bars.parquet", 5, pa.array([8], pa.int32()), datetime(2024, 1, 5, 14, 30), "ns", "UTC", adj_close=pa.nulls(1))
    assert len(read_by_types(spark, str(tmp_path), ["date", "volume"])) == 4
    rows = read_raw_bars(spark, str(tmp_path), zone="America/New_York").orderBy("date").collect()
    assert [(r.date, r.close, r.volume, r.adj_close) for r in rows] == [
        (DAY, 2.0, 5, None), (datetime(2024, 1, 3), 3.0, 7, None), (datetime(2024, 1, 4), 4.0, None, 1.5), (datetime(2024, 1, 5, 9, 30), 5.0, 8, None)]
    assert clean_bars(read_raw_bars(spark, str(tmp_path))).count() == 3


def test_later_folder_wins_under_equal_file_names(spark, tmp_path):
    for day, close in (("landed=2024-01-01", 2.0), ("landed=2024-01-02", 3.0), ("landed=2024-01-03", 4.0)):
        save(tmp_path / day / "part-0.parquet", close, [1] if close != 3.0 else [1.0])
    assert [r.close for r in clean_bars(read_raw_bars(spark, str(tmp_path))).collect()] == [4.0]


def test_file_without_a_required_column_is_an_error(spark, tmp_path):
    save(tmp_path / "a.parquet", 2.0, [5])
    pq.write_table(pa.table({"date": [DAY], "ticker": ["A"]}), tmp_path / "b.parquet")
    with pytest.raises(ValueError, match="open, high, low, close, volume"):
        read_raw_bars(spark, str(tmp_path))


def test_instants_stay_apart_in_any_session_zone(spark, tmp_path):
    for i, hour in enumerate((5, 6)):
        save(tmp_path / f"{i}.parquet", 2.0 + i, [1], datetime(2023, 11, 5, hour, 30), zone="UTC")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = {r.date.hour: r.close for r in clean_bars(read_raw_bars(spark, str(tmp_path))).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == {5: 2.0, 6: 3.0}
