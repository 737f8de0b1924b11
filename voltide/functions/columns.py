"""Scalar and window column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense: ASCII blanks, tabs and
# newlines, no-break space, the typographic spaces and the ideographic space.
# (?U) makes Java's \s follow the Unicode White_Space property.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"

PRICE_COLS = ("open", "high", "low", "close")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ticker(c: str | Column = "ticker") -> Column:
    """Remove leading and trailing Unicode white space; inner text and case stay, null stays null."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that counts, comparisons and windows treat it as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_valid_price(c: str | Column) -> Column:
    """Present, not NaN and strictly positive.  Spark orders NaN above every number, hence the explicit test."""
    x = _col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (x > 0), F.lit(False))


def is_valid_bar(volume: str = "volume") -> Column:
    """The cleaning rule: four valid prices, volume present and >= 0, and high >= low."""
    cond = F.lit(True)
    for p in PRICE_COLS:
        cond = cond & is_valid_price(p)
    v = F.col(volume)
    cond = cond & v.isNotNull() & (v >= 0) & (F.col("high") >= F.col("low"))
    return F.coalesce(cond, F.lit(False))


def ticker_window(ticker: str = "ticker", date: str = "date") -> WindowSpec:
    """Per-ticker time order; every trailing and forward frame hangs off this one spec."""
    return Window.partitionBy(ticker).orderBy(date)


def full_window(
    agg: Callable[[Column], Column],
    c: str | Column,
    spec: WindowSpec,
    n: int,
    start: int | None = None,
    end: int = 0,
) -> Column:
    """``agg`` over a frame of exactly ``n`` rows, null unless all ``n`` values exist.

    The frame is ``rowsBetween(1 - n, 0)`` (trailing, current row included) unless
    ``start``/``end`` say otherwise; a forward label uses ``(1, h)``.
    """
    x = _col(c)
    lo = 1 - n if start is None else start
    frame = spec.rowsBetween(lo, end)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def regime_of(label: str | Column, edges: Sequence[float], clamp: bool = False) -> Column:
    """Bin a label with closed-right intervals ``[e0, e1], (e1, e2], ...``.

    The regime is the number of inner edges strictly below the label.  Without
    ``clamp`` a label outside ``[e0, e_last]`` or null gets no regime; with it,
    labels beyond the ends take the nearest end regime.
    """
    y = _col(label)
    inner = list(edges[1:-1])
    r = F.lit(0)
    for e in inner:
        r = r + F.when(y > F.lit(float(e)), 1).otherwise(0)
    r = r.cast("int")
    if clamp:
        return F.when(y.isNotNull() & ~F.isnan(y), r)
    inside = y.isNotNull() & ~F.isnan(y) & (y >= F.lit(float(edges[0]))) & (y <= F.lit(float(edges[-1])))
    return F.when(inside, r)
