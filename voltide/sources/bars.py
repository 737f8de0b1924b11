"""Typed scans of landed bar tables and the ingest-side symbol and date selection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltide.functions.clock import in_zone, since_epoch
from voltide.functions.columns import nan_to_null, strip_ticker
from voltide.sources.folders import read_by_types

# Canonical bar columns, in table order.
BAR_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "adj_close", "volume"]

BAR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

# A landed bar: the canonical columns between an arrival number and an arrival time.
RAW_BAR_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())] + list(BAR_SCHEMA.fields) + [T.StructField("landed_at", T.TimestampNTZType())]
)
RAW_BAR_COLUMNS = [f.name for f in RAW_BAR_SCHEMA.fields]

REQUIRED_BAR_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> None:
    """Fail at plan time, naming every required column the input lacks."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def wall_clock(c: Column, dtype: T.DataType, zone: str = "UTC") -> Column:
    """A ``timestamp_ntz`` holding the wall-clock time.

    Zone-less values keep their clock reading.  An instant (``timestamp``) is
    shown in ``zone``; strings with an offset keep their local reading, the
    offset being dropped rather than applied.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.TimestampType):
        return in_zone(since_epoch(F.unix_micros(c)), zone)
    if isinstance(dtype, T.StringType):
        return F.to_timestamp_ntz(F.regexp_replace(c, r"(Z|[+-]\d{2}:?\d{2})$", ""))
    return c.cast("timestamp_ntz")


def typed_bars(df: DataFrame, with_arrival: bool = True, zone: str = "UTC", nan_as_null: bool = True) -> DataFrame:
    """Cast a landed bar frame to the fixed schema; NaN prices become null unless ``nan_as_null`` is off.

    A missing ``adj_close`` (or ``seq``/``landed_at`` when absent) reads as all
    null; every other required column must exist.
    """
    require_columns(df, REQUIRED_BAR_COLUMNS, "bar table")
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    schema = RAW_BAR_SCHEMA if with_arrival else BAR_SCHEMA
    cols = []
    for field in schema.fields:
        name = field.name
        if name not in types:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
            continue
        c = F.col(name)
        if isinstance(field.dataType, T.TimestampNTZType):
            c = wall_clock(c, types[name], zone)
        else:
            if isinstance(types[name], (T.DoubleType, T.FloatType)) and isinstance(field.dataType, T.LongType):
                c = nan_to_null(c)
            c = c.cast(field.dataType)
        if nan_as_null and name in PRICE_COLUMNS:
            c = nan_to_null(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def ntz_literal(value: datetime | str) -> Column:
    """A wall-clock timestamp literal; a date-only value means midnight."""
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def in_arrival_order(tables: Sequence[DataFrame]) -> list[DataFrame]:
    """Scanned tables with ``seq``: the order of all their files by full path, then of the rows within each."""
    places = [t.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")) for t in tables]
    names = reduce(DataFrame.union, [t.select("_file") for t in places]).distinct()
    # One row per file.
    files = names.withColumn("_number", F.row_number().over(Window.orderBy("_file")).cast("bigint"))
    return [t.join(files, "_file").withColumn("seq", F.shiftleft("_number", 40) + F.col("_row")).drop("_file", "_number", "_row") for t in places]


def read_raw_bars(spark: SparkSession, path: str, zone: str = "UTC", nan_as_null: bool = True) -> DataFrame:
    """Scan a landed bar table under the fixed raw schema, one row per stored row.

    The table may be a file or a folder with subfolders, and its files may differ in their columns' types.  A table
    without arrival numbers is taken to have arrived in the order in which it is stored.  A file that lacks a
    required column is an error.
    """
    tables = read_by_types(spark, path, RAW_BAR_COLUMNS)
    if not all("seq" in t.columns for t in tables):
        tables = in_arrival_order([t.drop("seq") for t in tables])
    return reduce(DataFrame.unionByName, [typed_bars(t, with_arrival=True, zone=zone, nan_as_null=nan_as_null) for t in tables])


def select_bars(
    bars: DataFrame,
    tickers: Sequence[str],
    start: datetime | str,
    end: datetime | str | None = None,
) -> DataFrame:
    """Landed rows of the chosen symbols with ``start <= date < end``; rows are returned unchanged.

    Symbols compare after stripping edge white space, with case kept.  The date
    bounds reach the Parquet scan as pushed filters.
    """
    cond = F.col("date") >= ntz_literal(start)
    if end is not None:
        cond = cond & (F.col("date") < ntz_literal(end))
    return bars.filter(cond & strip_ticker("ticker").isin(list(tickers)))
