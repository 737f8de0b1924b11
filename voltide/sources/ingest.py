"""Ingest of landed vendor files into canonical bars: reshape, select, adjust and resample in one chain."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators.clean import adjust_prices
from voltide.operators.resample import resample_bars
from voltide.sources.bars import BAR_COLUMNS, select_bars, typed_bars
from voltide.sources.vendor import canonical_bars, wide_to_long


def ingest_bars(
    spark: SparkSession,
    path: str,
    tickers: Sequence[str],
    start: datetime | str,
    end: datetime | str | None = None,
    layout: str = "long",
    ticker: str | None = None,
    interval: str | None = None,
    auto_adjust: bool = False,
    zone: str = "UTC",
) -> DataFrame:
    """Canonical bars of ``tickers`` in ``[start, end)`` from a landed file.

    ``layout`` is ``long`` (canonical columns), ``wide`` (``<field>_<symbol>``
    columns) or ``flat`` (one unnamed symbol, tagged with ``ticker``).  With
    ``auto_adjust`` prices are split- and dividend-adjusted; with ``interval``
    (``5m``, ``1h``, ``1d``, ``week``) bars with all four prices are resampled.
    """
    landed = spark.read.parquet(path)
    if layout == "wide":
        bars = wide_to_long(landed, zone=zone)
    elif layout == "flat":
        if ticker is None:
            raise ValueError("a flat download needs the ticker it belongs to")
        bars = canonical_bars(landed, ticker, zone)
    elif layout == "long":
        bars = typed_bars(landed, with_arrival=False, zone=zone)
    else:
        raise ValueError(f"unknown layout {layout!r}")
    bars = select_bars(bars, tickers, start, end)
    if auto_adjust:
        bars = adjust_prices(bars)
    if interval:
        for price in ("open", "high", "low", "close"):
            bars = bars.where(F.col(price).isNotNull() & ~F.isnan(price))
        bars = resample_bars(bars, interval)
    return bars.select(*BAR_COLUMNS)
