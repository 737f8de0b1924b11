"""Bars from trade prints: open, high, low, close and volume per symbol and clock bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.clock import clock_trunc, common_interval
from voltide.functions.columns import is_valid_price
from voltide.sources.bars import BAR_COLUMNS, require_columns

PRINT_COLUMNS = ["trade_id", "ts", "ticker", "price", "size"]


def usable_prints(prints: DataFrame) -> DataFrame:
    """Prints with a usable price, each trade once.

    Repeated prints are exact copies sharing a ``trade_id``; grouping by the
    trade number (and its ticker, which copies share) keeps one of each.  The
    remaining buffers are fixed-width, so this stays a hash aggregate with a
    map-side partial stage.
    """
    require_columns(prints, PRINT_COLUMNS, "trade prints")
    valid = prints.filter(is_valid_price("price"))
    return valid.groupBy("trade_id", "ticker").agg(
        F.first("ts").alias("ts"),
        F.first("price").alias("price"),
        F.first("size").alias("size"),
    )


def resample_prints(prints: DataFrame, unit: str = "hour", deduplicated: bool = False) -> DataFrame:
    """OHLCV bars per (ticker, ``clock_trunc(unit, ts)``) over the used prints.

    Open and close follow ``(ts, trade_id)`` order, so simultaneous prints still
    resolve the same way on every run.  The aggregation has a partial stage
    before its shuffle; a hot ticker spreads over its many buckets.
    """
    used = prints if deduplicated else usable_prints(prints)
    bucket = clock_trunc(unit, "ts").alias("date")
    order = F.struct(F.col("ts"), F.col("trade_id"), F.col("price"))
    bars = used.groupBy("ticker", bucket).agg(
        F.min(order).alias("first"),
        F.max(order).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("size").alias("volume"),
    )
    return bars.select(
        "date",
        "ticker",
        F.col("first.price").alias("open"),
        "high",
        "low",
        F.col("last.price").alias("close"),
        F.lit(None).cast("double").alias("adj_close"),
        F.col("volume").cast("bigint").alias("volume"),
    ).select(*BAR_COLUMNS)


def resample_bars(bars: DataFrame, unit: str = "day") -> DataFrame:
    """Coarser bars from finer ones per (ticker, ``clock_trunc(unit, date)``).

    Open is the first bar's open and close the last bar's close (bars are one
    per ticker and time, so time order is total); high and low are the
    extremes, volume the sum, and the adjusted close the last bar's.  Every
    aggregate has a fixed-width buffer, so this is a hash aggregate with a
    map-side partial stage.
    """
    require_columns(bars, ["date", "ticker", "open", "high", "low", "close", "volume"], "bars")
    bucket = clock_trunc(unit, "date").alias("bucket")
    has_adj = "adj_close" in bars.columns
    out = bars.groupBy("ticker", bucket).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        (F.max_by("adj_close", "date") if has_adj else F.lit(None).cast("double")).alias("adj_close"),
        F.sum("volume").cast("bigint").alias("volume"),
    )
    return out.withColumnRenamed("bucket", "date").select(*BAR_COLUMNS)


def volatility_by_interval(prints: DataFrame, intervals: Sequence[str], annualization: int = 252) -> DataFrame:
    """Annualised volatility per ticker and bar length, from the squared returns between consecutive closes.

    Returns run across gaps and nights; those of bars on a ticker's first day are left out.  Prints are read once,
    into the closes of buckets that all ``intervals`` are made of.  An unknown interval raises an error.
    """
    order = F.struct("ts", "trade_id", "price")
    finest = usable_prints(prints).groupBy("ticker", clock_trunc(common_interval(intervals), "ts").alias("date")).agg(F.max(order).alias("last"))
    lengths = F.explode(F.array(*[F.struct(F.lit(i).alias("interval"), clock_trunc(i, "date").alias("bucket")) for i in intervals])).alias("b")
    bars = finest.select("ticker", "last", lengths).groupBy("ticker", "b.interval", "b.bucket").agg(F.max("last").alias("last"))
    series = Window.partitionBy("ticker", "interval").orderBy("bucket")
    day = F.to_date("bucket")
    steps = bars.select(
        "ticker", "interval", day.alias("day"), F.first(day).over(series).alias("first_day"), F.lag(day).over(series).alias("day_before"),
        (F.log("last.price") - F.lag(F.log("last.price")).over(series)).alias("step"),
    )
    later = F.col("day") > F.col("first_day")
    return steps.groupBy("ticker", "interval").agg(
        F.count_if(later & (F.col("day") > F.col("day_before"))).alias("days"),
        F.count_if(later).alias("returns"),
        F.sum(F.when(later, F.col("step") * F.col("step"))).alias("squares"),
    ).select("ticker", "interval", "days", "returns", F.sqrt(F.try_divide(annualization * F.col("squares"), F.col("days"))).alias("volatility"))
