"""The market-volatility context series and its join onto asset bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.columns import full_window
from voltide.settings import INDEX_COLS

# Names under which the volatility index is landed; both form one series.
VOLATILITY_INDEX_TICKERS = ("^VIX", "VIX")

# Largest index series accepted for a broadcast join: one row per session for
# many decades of intraday stamps is still far below this.
MAX_INDEX_ROWS = 5_000_000


def select_index(clean_index: DataFrame, tickers: Sequence[str] = VOLATILITY_INDEX_TICKERS) -> DataFrame:
    """The volatility-index rows of a clean index table, as ``date``, ``vix_close``, ``vix_volume``."""
    return clean_index.filter(F.col("ticker").isin(list(tickers))).select(
        "date", F.col("close").alias("vix_close"), F.col("volume").alias("vix_volume")
    )


def index_features(series: DataFrame, windows: Sequence[int] = (10, 20)) -> DataFrame:
    """Log return and short-window (not annualised) volatility over the index's own rows.

    The series is one row per date, a few thousand rows per decade, so a single
    ordered window over it is cheap; the asset panel is never windowed this way.
    """
    w = Window.orderBy("date")
    out = series.withColumn("vix_log_return", F.log("vix_close") - F.lag(F.log("vix_close")).over(w))
    cols = {f"vix_rv_{n}": full_window(F.stddev_samp, "vix_log_return", w, n) for n in windows}
    return out.withColumns(cols)


def check_unique_dates(series: DataFrame) -> None:
    """Fail when the index has two rows on one date (for instance both names on one session)."""
    dup = series.groupBy("date").count().filter(F.col("count") > 1)
    row = dup.agg(F.count("*").alias("n"), F.min("date").alias("first")).first()
    if row["n"]:
        raise ValueError(f"index has {row['n']} dates with more than one row, the first {row['first']}")


def changed_dates(before: DataFrame, after: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Dates on which any context column of two index tables differs by more than ``rel``; null is a value of its own."""
    old = before.select("date", F.struct(*INDEX_COLS).alias("old"))
    new = after.select("date", F.struct(*INDEX_COLS).alias("new"))
    differs = F.lit(False)
    for c in INDEX_COLS:
        a, b = F.col(f"old.{c}"), F.col(f"new.{c}")
        differs = differs | F.coalesce(F.abs(a - b) > rel * F.greatest(F.abs(a), F.abs(b)), a.isNull() != b.isNull())
    return old.join(new, "date", "outer").where(differs).select("date")


def join_index(assets: DataFrame, index: DataFrame, max_rows: int = MAX_INDEX_ROWS) -> DataFrame:
    """Left equi-join on exact ``date``; unmatched bars get null context, nothing is carried forward.

    The index side is broadcast after its row count is checked against
    ``max_rows``; a larger index falls back to a shuffled join.  A null date
    matches nothing.
    """
    side = index.select("date", *INDEX_COLS)
    n = side.count()
    if n <= max_rows:
        side = F.broadcast(side)
    return assets.join(side, on="date", how="left").select(*assets.columns, *INDEX_COLS)
