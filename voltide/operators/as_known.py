"""Features as they could be known shortly after each bar, without what landed later.

A landing counts from its arrival until the next landing of the same bar.  Most bars land in time and are never sent
again, so they count for every later bar.  Ordered by the number of such settled bars before them, a window over the
longest trailing length also takes in each revised, late or withdrawn landing that lies between them.  Which of these
counted at the time is then decided bar by bar, so one shuffle and one sort do for all bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.columns import is_valid_bar, strip_ticker
from voltide.settings import DEFAULT_SETTINGS, FeatureSettings

DELAY = "48 hours"


def _last(values: Column, n: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), F.lit(n))


def _deviation(values: Column) -> Column:
    """Sample deviation of an array, from running means."""
    start = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))

    def add(s: Column, x: Column) -> Column:
        step = x - s["mean"]
        mean = s["mean"] + step / (s["n"] + 1)
        return F.struct((s["n"] + 1).alias("n"), mean.alias("mean"), (s["squares"] + step * (x - mean)).alias("squares"))

    return F.aggregate(values, start, add, lambda s: F.sqrt(s["squares"] / (s["n"] - 1)))


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda s, x: s + x) / F.size(values)


def landing_spans(raw: DataFrame, delay: str = DELAY) -> DataFrame:
    """Valid landings with ``known`` and ``until``: they count at instants after the first, up to the second (null: for good).

    Landings that were replaced before the bar's own ``delay`` was over never count and are left out.
    """
    keyed = raw.withColumn("ticker", strip_ticker("ticker")).where(F.col("ticker").isNotNull())
    later = Window.partitionBy("ticker", "date").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    spans = keyed.withColumns({"known": F.col("landed_at"), "until": F.min("landed_at").over(later)})
    due = F.col("date") + F.expr(f"INTERVAL {delay}")
    return spans.where(is_valid_bar() & (F.col("until").isNull() | (F.col("until") >= due))).select("ticker", "date", "close", "volume", "known", "until", due.alias("due"))


def features_as_known(raw: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS, delay: str = DELAY) -> DataFrame:
    """``add_features``' trailing columns for each bar, computed from what had landed before ``delay`` after its date.

    A bar that landed later than that has no row, but counts in later ones.
    """
    longest = max(max(settings.rv_windows) + 1, *settings.vol_windows)
    by_date = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    settled = F.col("until").isNull() & (F.col("known") < F.col("due"))
    numbered = landing_spans(raw, delay).withColumn("place", F.sum(F.when(settled, 1).otherwise(0)).over(by_date))
    landing = F.struct("date", F.log("close").alias("price"), F.col("volume").cast("double").alias("volume"), "known", "until")
    near = Window.partitionBy("ticker").orderBy("place").rangeBetween(1 - longest, 0)
    rows = numbered.withColumn("near", F.collect_list(landing).over(near)).where((F.col("known") < F.col("due")))

    def counted(b: Column) -> Column:
        return (b["date"] <= F.col("date")) & (b["known"] < F.col("due")) & (b["until"].isNull() | (b["until"] >= F.col("due")))

    rows = rows.withColumn("bars", _last(F.array_sort(F.filter("near", counted)), longest)).drop("near")
    prices, n = F.col("bars.price"), F.size("bars")
    returns = F.zip_with(F.slice(prices, F.lit(2), n), F.slice(prices, F.lit(1), n - 1), lambda now, before: now - before)
    rows = rows.select("ticker", "date", "close", "volume", returns.alias("returns"), F.col("bars.volume").alias("volumes"))
    cols = {"log_return": F.try_element_at("returns", F.lit(-1))}
    for k in settings.rv_windows:
        cols[f"rv_{k}"] = F.when(F.size("returns") >= k, F.sqrt(F.lit(float(settings.annualization))) * _deviation(_last(F.col("returns"), k)))
    for k in settings.vol_windows:
        full, last = F.size("volumes") >= k, _last(F.col("volumes"), k)
        cols |= {f"vol_mean_{k}": F.when(full, _mean(last)), f"vol_std_{k}": F.when(full, _deviation(last))}
    return rows.select("ticker", "date", "close", "volume", *[c.alias(name) for name, c in cols.items()])
