"""Trailing return, volatility and volume features and the forward volatility label.

All columns come from one per-ticker window spec, so the plan has one exchange
on ``ticker`` and one sort that every frame reuses.  Frames count rows, not
calendar days, and a value is null unless its whole frame exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.columns import full_window, ticker_window
from voltide.settings import DEFAULT_SETTINGS, FeatureSettings
from voltide.sources.bars import require_columns

FEATURE_INPUTS = ["date", "ticker", "close", "volume"]


def _sqrt(a: int) -> Column:
    return F.sqrt(F.lit(float(a)))


def with_log_return(df: DataFrame, price: str = "close") -> DataFrame:
    """``log_return = ln(price) - ln(previous price)`` per ticker; null on a ticker's first row."""
    w = ticker_window()
    return df.withColumn("log_return", F.log(price) - F.lag(F.log(price)).over(w))


def forward_vol(h: int, annualization: int) -> Column:
    """``sqrt(a)`` times the sample deviation of the next ``h`` returns, current row excluded."""
    return _sqrt(annualization) * full_window(F.stddev_samp, "log_return", ticker_window(), h, start=1, end=h)


def add_features(
    bars: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    price: str = "close",
    block_rows: int | None = None,
) -> DataFrame:
    """Every bar with a ticker, plus ``log_return``, ``rv_n``, ``vol_mean_n``/``vol_std_n`` and ``fwd_rv_h``.

    Null tickers are dropped first.  ``adj_close`` is never used.  With
    ``block_rows`` a series longer than that is cut into row blocks with halos
    (see ``blocked_features``), so no task holds more than one block.
    """
    require_columns(bars, FEATURE_INPUTS, "feature input")
    if block_rows is not None:
        return blocked_features(bars, settings, price, block_rows)
    return _series_features(bars.filter(F.col("ticker").isNotNull()), settings, price, "ticker")


def _series_features(bars: DataFrame, settings: FeatureSettings, price: str, series: str | list[str]) -> DataFrame:
    keys = [series] if isinstance(series, str) else list(series)
    w = Window.partitionBy(*keys).orderBy("date")
    base = bars.withColumn("log_return", F.log(price) - F.lag(F.log(price)).over(w))
    volume = F.col("volume").cast("double")
    root = _sqrt(settings.annualization)
    cols: dict[str, Column] = {}
    for n in settings.rv_windows:
        cols[f"rv_{n}"] = root * full_window(F.stddev_samp, "log_return", w, n)
    for n in settings.vol_windows:
        cols[f"vol_mean_{n}"] = full_window(F.avg, volume, w, n)
        cols[f"vol_std_{n}"] = full_window(F.stddev_samp, volume, w, n)
    h = settings.horizon
    cols[settings.label_col] = root * full_window(F.stddev_samp, "log_return", w, h, start=1, end=h)
    return base.withColumns(cols)


def blocked_features(bars: DataFrame, settings: FeatureSettings, price: str, block_rows: int, chunk: str = "month") -> DataFrame:
    """``add_features`` computed per row block of each series instead of per whole series.

    1. Rows are numbered within (ticker, ``chunk`` of date), in parallel per chunk.
    2. Chunk sizes (a small table) give each chunk's first position per ticker,
       hence every row's position in its series.
    3. Row ``g`` belongs to block ``g // block_rows`` and is copied as a halo to
       the next block when within ``back`` rows of it, and to the previous
       block when within ``ahead`` rows of it.
    4. Features are computed per (ticker, block) over own and halo rows; only
       own rows are kept.  The halos cover every frame, so values are exact.
    """
    back = max([*settings.rv_windows, *settings.vol_windows, 1])
    ahead = settings.horizon
    if block_rows < max(back, ahead):
        raise ValueError(f"block_rows must be at least {max(back, ahead)}")
    rows = bars.filter(F.col("ticker").isNotNull()).withColumn("_chunk", F.date_trunc(chunk, F.col("date")))
    in_chunk = Window.partitionBy("ticker", "_chunk").orderBy("date")
    rows = rows.withColumn("_i", F.row_number().over(in_chunk) - 1)
    sizes = rows.groupBy("ticker", "_chunk").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("ticker").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("ticker", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    placed = rows.join(starts, ["ticker", "_chunk"]).withColumn("_g", F.col("_start") + F.col("_i"))
    g, b = F.col("_g"), F.floor(F.col("_g") / block_rows)
    copies = F.array(
        F.struct(b.alias("block"), F.lit(True).alias("own")),
        F.when(g >= (b + 1) * block_rows - back, F.struct((b + 1).alias("block"), F.lit(False).alias("own"))),
        F.when((g < b * block_rows + ahead) & (b > 0), F.struct((b - 1).alias("block"), F.lit(False).alias("own"))),
    )
    spread = placed.select(*bars.columns, F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("_c"))
    spread = spread.select(*bars.columns, F.col("_c.block").alias("_block"), F.col("_c.own").alias("_own"))
    feats = _series_features(spread, settings, price, ["ticker", "_block"])
    return feats.filter("_own").drop("_block", "_own")


def features_near(bars: DataFrame, changed: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS, price: str = "close") -> DataFrame:
    """``add_features`` for the bars near changed ones only: every row that a change can reach.

    ``changed`` has the ``ticker`` and ``date`` of bars that were added, revised or removed; ``bars`` is the table after
    that.  A change reaches later rows through the trailing windows and earlier ones through the label.  Features
    are computed over these rows and the margins that their own frames need.
    """
    marks = changed.select("ticker", "date").where(F.col("ticker").isNotNull()).distinct()
    touched = bars.join(marks.select("ticker").distinct(), "ticker", "left_semi").select(bars.columns)
    rows = touched.withColumn("_mark", F.lit(0)).unionByName(marks.withColumn("_mark", F.lit(1)), allowMissingColumns=True)
    after = max([*settings.rv_windows, *settings.vol_windows, 1]) + 1
    before = settings.horizon + 1
    series = Window.partitionBy("ticker").orderBy("date")
    near = {
        "_reached": F.max("_mark").over(series.rowsBetween(-after, before)),
        "_needed": F.max("_mark").over(series.rowsBetween(-after - before, before + after)),
    }
    inputs = rows.withColumns(near).where((F.col("_needed") == 1) & (F.col("_mark") == 0)).drop("_mark", "_needed")
    return _series_features(inputs, settings, price, "ticker").where(F.col("_reached") == 1).drop("_reached")


BLOCK_ROWS_SETTING = "voltide.features.blockRows"


def session_block_rows(spark) -> int | None:
    """Row-block size for feature windows from the session setting ``voltide.features.blockRows``, if any."""
    value = spark.conf.get(BLOCK_ROWS_SETTING, None)
    return int(value) if value else None


def features_in(spark, bars: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS, price: str = "close") -> DataFrame:
    """``add_features`` with the session's row-block setting applied."""
    return add_features(bars, settings, price, session_block_rows(spark))


def forward_labels(bars: DataFrame, horizons: Sequence[int], annualization: int = 252) -> DataFrame:
    """``fwd_rv_h`` for several horizons at once, over one per-ticker window."""
    require_columns(bars, FEATURE_INPUTS, "label input")
    base = with_log_return(bars.filter(F.col("ticker").isNotNull()))
    return base.withColumns({f"fwd_rv_{h}": forward_vol(h, annualization) for h in horizons})


def warmup_columns(settings: FeatureSettings = DEFAULT_SETTINGS) -> list[str]:
    """Columns that must be present for a complete library-variant row."""
    return ["log_return", *settings.rv_cols, settings.label_col, *settings.volume_cols]


def complete_columns(settings: FeatureSettings = DEFAULT_SETTINGS) -> list[str]:
    """Columns that must be present for a complete row before regimes are fitted on merged bars."""
    return ["log_return", *settings.rv_cols, settings.label_col, "vix_close", "vix_rv_10", "vix_rv_20"]


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column that the table has is non-null; absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    cond = F.lit(True)
    for c in present:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def drop_warmup(features: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Library variant: drop rows with an incomplete trailing window or forward label."""
    return drop_missing(features, warmup_columns(settings))


def drop_incomplete(features: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Script variant: also require the index close and index volatilities."""
    return drop_missing(features, complete_columns(settings))

