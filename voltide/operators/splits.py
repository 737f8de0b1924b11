"""Time-based splits of labelled rows.

A date-only bound means midnight, so an intraday row later on the bound's day
falls after it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltide.sources.bars import ntz_literal


def _ts(value: datetime | str) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def split_train_test(df: DataFrame, train_end: datetime | str, test_start: datetime | str, date_col: str = "date") -> DataFrame:
    """Add ``split``: ``train`` for ``date <= train_end``, ``test`` for ``date >= test_start``; rows in a gap are left out.

    Bounds that overlap are accepted only when no row falls in both; otherwise
    the job fails with the overlap count.
    """
    d = F.col(date_col)
    te, ts = ntz_literal(train_end), ntz_literal(test_start)
    if _ts(test_start) <= _ts(train_end):
        overlap = df.filter((d >= ts) & (d <= te)).count()
        if overlap:
            raise ValueError(f"train and test overlap: {overlap} rows fall in both sets")
    split = F.when(d <= te, "train").when(d >= ts, "test")
    return df.withColumn("split", split).filter(F.col("split").isNotNull())


def split_train_val_test(df: DataFrame, train_end: datetime | str, val_end: datetime | str | None = None, date_col: str = "date") -> DataFrame:
    """Add ``split``: ``train`` up to ``train_end``, ``validation`` up to ``val_end``, ``test`` after."""
    d = F.col(date_col)
    te = ntz_literal(train_end)
    split = F.when(d <= te, "train")
    if val_end is not None:
        if _ts(val_end) < _ts(train_end):
            raise ValueError(f"val_end {val_end} precedes train_end {train_end}")
        split = split.when(d <= ntz_literal(val_end), "validation")
    split = split.when(d.isNotNull(), "test")
    return df.withColumn("split", split).filter(F.col("split").isNotNull())


def split_profile(split_rows: DataFrame, target: str = "regime") -> DataFrame:
    """Rows per (split, class), null class included, next to the split's size."""
    counts = split_rows.groupBy("split", target).agg(F.count("*").alias("n"))
    w = Window.partitionBy("split")
    return counts.withColumn("split_rows", F.sum("n").over(w))
