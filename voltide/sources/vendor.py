"""Vendor download layouts reshaped into canonical long bars.

A wide download has one row per session and one ``<field>_<symbol>`` column per
field and symbol; a flat download holds a single unnamed symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltide.sources.bars import BAR_COLUMNS, BAR_SCHEMA, wall_clock

# Vendor field names, as they appear in the wide column names.
BAR_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]

# Vendor spellings of the canonical columns in flat downloads.
VENDOR_NAMES = {
    "Date": "date",
    "Datetime": "date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}


def wide_symbols(wide: DataFrame, date_col: str = "date") -> dict[str, dict[str, str]]:
    """Map each symbol to its field columns; a name splits at its last underscore."""
    out: dict[str, dict[str, str]] = {}
    for name in wide.columns:
        if name == date_col:
            continue
        field, sep, symbol = name.rpartition("_")
        if not sep or field not in BAR_FIELDS:
            raise ValueError(f"column {name!r} is not <field>_<symbol> with a known field")
        out.setdefault(symbol, {})[field] = name
    return out


def wide_to_long(wide: DataFrame, date_col: str = "date", zone: str = "UTC") -> DataFrame:
    """One canonical bar per input row and symbol, rows whose values are all null included.

    The unpivot is a single generator over the row (``inline`` of an array of
    structs), so it is a narrow, per-partition step with no shuffle.
    """
    types = dict((f.name, f.dataType) for f in wide.schema.fields)
    symbols = wide_symbols(wide, date_col)
    entries = []
    for symbol in sorted(symbols):
        fields = symbols[symbol]
        parts = [F.lit(symbol.upper()).alias("ticker")]
        for f in BAR_SCHEMA.fields[2:]:
            src = fields.get(f.name)
            value = F.col(src).cast(f.dataType) if src else F.lit(None).cast(f.dataType)
            parts.append(value.alias(f.name))
        entries.append(F.struct(*parts))
    date = wall_clock(F.col(date_col), types[date_col], zone).alias("date")
    if not entries:
        return wide.select(date, *[F.lit(None).cast(f.dataType).alias(f.name) for f in BAR_SCHEMA.fields[1:]]).limit(0)
    long = wide.select(date, F.inline(F.array(*entries)))
    return long.select(*BAR_COLUMNS)


def long_to_wide(bars: DataFrame, symbols: list[str]) -> DataFrame:
    """Inverse of ``wide_to_long`` for the given symbols: one row per date, lower-case ``<field>_<symbol>`` columns."""
    aggs = []
    for s in symbols:
        for f in BAR_FIELDS:
            aggs.append(F.max(F.when(F.col("ticker") == s, F.col(f))).alias(f"{f}_{s.lower()}"))
    return bars.groupBy("date").agg(*aggs)


def canonical_bars(flat: DataFrame, ticker: str, zone: str = "UTC") -> DataFrame:
    """Tag a flat one-symbol download with ``ticker`` and give it the canonical columns.

    ``Datetime`` instants become wall-clock time in ``zone``; a missing
    ``Adj Close`` becomes a null ``adj_close``.
    """
    renamed = flat
    for src, dst in VENDOR_NAMES.items():
        if src in flat.columns:
            renamed = renamed.withColumnRenamed(src, dst)
    renamed = renamed.toDF(*[c.lower() if c not in BAR_COLUMNS else c for c in renamed.columns])
    if "date" not in renamed.columns:
        raise ValueError("flat download has no Date or Datetime column")
    types = dict((f.name, f.dataType) for f in renamed.schema.fields)
    cols = [wall_clock(F.col("date"), types["date"], zone).alias("date"), F.lit(ticker).alias("ticker")]
    for f in BAR_SCHEMA.fields[2:]:
        if f.name in types:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return renamed.select(*cols)


def empty_bars(spark) -> DataFrame:
    return spark.createDataFrame([], BAR_SCHEMA)

