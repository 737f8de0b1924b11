"""Cleaning of landed bars: normalise keys, keep the latest landing, validate.

The order matters: the latest landing of a key is chosen first and validated
second, so a key whose latest landing is broken disappears even when an earlier
landing was fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.columns import is_valid_bar, is_valid_price, strip_ticker, ticker_window
from voltide.sources.bars import BAR_COLUMNS, REQUIRED_BAR_COLUMNS, require_columns


def normalize_keys(raw: DataFrame) -> DataFrame:
    """Strip edge white space from tickers; dates are already wall-clock ``timestamp_ntz``."""
    return raw.withColumn("ticker", strip_ticker("ticker"))


def latest_versions(raw: DataFrame, order_col: str = "seq") -> DataFrame:
    """One row per (stripped ticker, date): the landing with the largest ``order_col``.

    A grouped ``max_by`` keeps the plan a hash aggregate with a map-side partial
    stage, so a key landed many times is collapsed before the shuffle and a hot
    ticker is spread over its dates.  Null tickers form one group.
    """
    require_columns(raw, REQUIRED_BAR_COLUMNS + [order_col], "landed bars")
    keyed = normalize_keys(raw)
    values = [c for c in keyed.columns if c not in ("ticker", "date", order_col)]
    aggs = [F.max(order_col).alias(order_col)] + [F.max_by(c, order_col).alias(c) for c in values]
    out = keyed.groupBy("ticker", "date").agg(*aggs)
    return out.select(*[c for c in keyed.columns])


def clean_bars(raw: DataFrame, order_col: str = "seq") -> DataFrame:
    """Trusted bars: the latest landing of each key, kept only when valid, in the canonical columns."""
    latest = latest_versions(raw, order_col)
    return latest.filter(is_valid_bar()).select(*BAR_COLUMNS)


def validate_bars(bars: DataFrame) -> DataFrame:
    """Apply the validity rules to bars that are already one per key (no arrival column needed)."""
    require_columns(bars, REQUIRED_BAR_COLUMNS, "bars")
    return normalize_keys(bars).filter(is_valid_bar()).select(*BAR_COLUMNS)


def classify_landings(raw: DataFrame, order_col: str = "seq") -> DataFrame:
    """Every landed row with ``ticker_key`` (stripped) and the first rule it breaks, or null when it is kept.

    Reasons, in order: ``superseded``, ``bad_price``, ``bad_volume``,
    ``high_below_low``.  Each key's latest arrival comes from a grouped ``max``
    (partial aggregation before the shuffle) joined back on the key with
    null-safe equality, so a key landed very many times is split by adaptive
    skew handling instead of sitting in one window task.  The rows stay whole,
    so the raw ticker text is kept.
    """
    require_columns(raw, REQUIRED_BAR_COLUMNS + [order_col], "landed bars")
    keyed = raw.withColumn("ticker_key", strip_ticker("ticker"))
    latest = keyed.groupBy("ticker_key", "date").agg(F.max(order_col).alias("_latest"))
    latest = latest.select(F.col("ticker_key").alias("_k"), F.col("date").alias("_d"), "_latest")
    on = keyed["ticker_key"].eqNullSafe(latest["_k"]) & (keyed["date"] == latest["_d"])
    joined = keyed.join(latest, on, "left").drop("_k", "_d")
    prices_ok = F.lit(True)
    for p in ("open", "high", "low", "close"):
        prices_ok = prices_ok & is_valid_price(p)
    volume_ok = F.coalesce(F.col("volume").isNotNull() & (F.col("volume") >= 0), F.lit(False))
    range_ok = F.coalesce(F.col("high") >= F.col("low"), F.lit(False))
    reason = (
        F.when(F.col(order_col) < F.col("_latest"), "superseded")
        .when(~prices_ok, "bad_price")
        .when(~volume_ok, "bad_volume")
        .when(~range_ok, "high_below_low")
    )
    return joined.withColumn("reason", reason).drop("_latest")


def quarantine_bars(raw: DataFrame, order_col: str = "seq") -> DataFrame:
    """Landed rows that cleaning discards, with their raw ticker text and first broken rule."""
    classified = classify_landings(raw, order_col)
    return classified.filter(F.col("reason").isNotNull()).select(order_col, "date", "ticker", "reason")


def bar_quality_by_ticker(raw: DataFrame, order_col: str = "seq") -> DataFrame:
    """Per stripped ticker: rows received, superseded, invalid, kept, and the span of kept bars."""
    classified = classify_landings(raw, order_col)
    kept = F.col("reason").isNull()
    return classified.groupBy(F.col("ticker_key").alias("ticker")).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("reason") == "superseded").alias("superseded"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "superseded")).alias("invalid"),
        F.count_if(kept).alias("kept"),
        F.min(F.when(kept, F.col("date"))).alias("first_date"),
        F.max(F.when(kept, F.col("date"))).alias("last_date"),
    )


def bars_summary(bars: DataFrame, n_first: int = 10) -> DataFrame:
    """One row: bar count, first and last date, distinct tickers and the ``n_first`` smallest of them.

    The smallest tickers come from a top-k over the distinct tickers (a bounded
    ``TakeOrderedAndProject``), attached as a scalar subquery, so no task
    gathers the whole ticker set.
    """
    tickers = bars.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    first = tickers.orderBy("ticker").limit(n_first).agg(F.sort_array(F.collect_list("ticker")).alias("t"))
    stats = bars.agg(
        F.count("*").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("ticker").alias("tickers"),
    )
    return stats.select(
        "rows",
        "first_date",
        "last_date",
        "tickers",
        F.coalesce(first.scalar(), F.array().cast("array<string>")).alias("first_tickers"),
    )


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Split- and dividend-adjusted bars: OHLC scaled by ``adj_close / close``, volume unchanged, ``adj_close`` null.

    The adjusted close is the landed ``adj_close`` itself; bars without one, or with a close of 0, keep their prices.
    """
    has_adj = F.col("adj_close").isNotNull() & ~F.isnan("adj_close") & (F.col("close") != 0)
    factor = F.try_divide(F.col("adj_close"), F.col("close"))
    cols = {
        "open": F.when(has_adj, F.col("open") * factor).otherwise(F.col("open")),
        "high": F.when(has_adj, F.col("high") * factor).otherwise(F.col("high")),
        "low": F.when(has_adj, F.col("low") * factor).otherwise(F.col("low")),
        "close": F.when(has_adj, F.col("adj_close")).otherwise(F.col("close")),
        "adj_close": F.lit(None).cast("double"),
    }
    return bars.withColumns(cols).select(*BAR_COLUMNS)


def missing_sessions(bars: DataFrame) -> DataFrame:
    """Runs of sessions that a ticker misses between its first and last bar: ``first_missing``, ``last_missing`` and ``sessions``.

    A session is a date on which any ticker has a bar.  Sessions are numbered (one row per date), so a jump
    in the numbers of a ticker's consecutive bars is a run, and no grid of tickers and dates is built.
    """
    bars = bars.where(F.col("ticker").isNotNull()).select("ticker", "date")
    calendar = Window.orderBy("date")
    sessions = bars.select("date").distinct().select(
        "date", F.row_number().over(calendar).alias("number"), F.lag("date").over(calendar).alias("before"), F.lead("date").over(calendar).alias("after")
    )
    following = F.lead(F.struct("number", "before")).over(ticker_window())
    steps = bars.join(sessions, "date").select("ticker", "number", "after", following.alias("next"))
    return steps.where(F.col("next.number") > F.col("number") + 1).select(
        "ticker", F.col("after").alias("first_missing"), F.col("next.before").alias("last_missing"), (F.col("next.number") - F.col("number") - 1).cast("bigint").alias("sessions")
    )
