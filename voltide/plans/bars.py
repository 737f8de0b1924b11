"""Jobs that land, select, clean and profile price bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltide.operators import clean
from voltide.operators.corrections import upsert_bars
from voltide.operators.resample import resample_bars, resample_prints, volatility_by_interval
from voltide.operators.features import features_in
from voltide.settings import FeatureSettings
from voltide.sources.bars import read_raw_bars, select_bars
from voltide.sources.ingest import ingest_bars
from voltide.sources.sinks import write_and_read, write_table
from voltide.sources.vendor import canonical_bars, wide_to_long
from voltide.workspace import output_path, run_path, table_path


def raw_bars(spark: SparkSession, data_dir: str, table: str = "raw_bars") -> DataFrame:
    return read_raw_bars(spark, table_path(data_dir, table))


def read_raw_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bars under the fixed raw schema, NaN prices as nulls, one row per stored row."""
    return raw_bars(spark, data_dir)


def clean_table(spark: SparkSession, data_dir: str, table: str = "raw_bars", name: str = "clean_bars") -> DataFrame:
    """Clean ``table`` and write it, ordered by ticker and date; returns the written table."""
    cleaned = clean.clean_bars(raw_bars(spark, data_dir, table))
    return write_and_read(spark, cleaned, output_path(spark, data_dir, name))


def clean_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trusted bar per symbol and session, written as the clean table."""
    return clean_table(spark, data_dir)


def clean_folder(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Clean a folder of downloads, whose files may differ in their types, into one table written to ``path``.

    Of several rows for one bar, the last by full file path and then by position counts.
    """
    write_table(clean.clean_bars(read_raw_bars(spark, folder)), path)
    return spark.read.parquet(path)


def clean_index_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index bars cleaned by the same rules, every index series kept."""
    return clean_table(spark, data_dir, "index_bars", "clean_index_bars")


def quarantine_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed bar that cleaning discards, with the first rule it breaks, written as its own table."""
    rejected = clean.quarantine_bars(raw_bars(spark, data_dir))
    return write_and_read(spark, rejected, output_path(spark, data_dir, "quarantine_bars"), order_by=None)


def bar_quality_by_ticker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing quality per symbol: received, superseded, invalid, kept and the kept span."""
    return clean.bar_quality_by_ticker(raw_bars(spark, data_dir))


def bars_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row summary of the clean table."""
    return clean.bars_summary(clean_table(spark, data_dir))


def latest_bar_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landing of every (stripped ticker, date), valid or not, with its values as landed (NaN included)."""
    return clean.latest_versions(read_raw_bars(spark, table_path(data_dir, "raw_bars"), nan_as_null=False))


# Symbols and range the ingest selection asks for: two listed symbols, one in
# lower case, from the start of 2018 up to (not including) 2020.
SELECT_TICKERS = ("AAAA", "AXLE", "aaaa")
SELECT_START = "2018-01-01 00:00:00"
SELECT_END = "2020-01-01 00:00:00"


def select_bars_job(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] = SELECT_TICKERS,
    start: str = SELECT_START,
    end: str | None = SELECT_END,
) -> DataFrame:
    """Landed rows of chosen symbols in ``[start, end)``, unchanged (NaN prices included)."""
    landed = read_raw_bars(spark, table_path(data_dir, "raw_bars"), nan_as_null=False)
    return select_bars(landed, tickers, start, end)


def adjust_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars in split- and dividend-adjusted prices."""
    return clean.adjust_prices(clean_table(spark, data_dir))


def upsert_bar_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the correction batch into the clean table, touching only the keys it lands."""
    target = run_path(spark, data_dir, "clean_bars_keyed")
    upsert_bars(spark, target, clean.clean_bars(raw_bars(spark, data_dir)))
    return upsert_bars(spark, target, clean.latest_versions(raw_bars(spark, data_dir, "bar_corrections")))


def weekly_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily bars rolled up into weekly bars (weeks start on Monday)."""
    return resample_bars(clean_table(spark, data_dir), "week")


def land_wide_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide vendor download as long canonical bars, written as a landed table."""
    long = wide_to_long(spark.read.parquet(table_path(data_dir, "wide_quotes")))
    return write_and_read(spark, long, output_path(spark, data_dir, "landed_wide_quotes"))


# The symbols and range of the weekly ingest.
INGEST_TICKERS = ("ALQEN", "CTWNX", "DLMRA", "GPSOV")
INGEST_START = "2018-01-01"
INGEST_END = "2024-01-01"


def ingest_bars_job(spark: SparkSession, data_dir: str, tickers: Sequence[str] = INGEST_TICKERS, start: str = INGEST_START, end: str | None = INGEST_END, interval: str = "week") -> DataFrame:
    """The whole ingest of the wide vendor file: chosen symbols and dates, adjusted prices, coarser bars; landed."""
    bars = ingest_bars(spark, table_path(data_dir, "wide_quotes"), tickers, start, end, layout="wide", interval=interval, auto_adjust=True)
    return write_and_read(spark, bars, output_path(spark, data_dir, "landed_interval_bars"))


def missing_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's runs of missing sessions, to request those dates again."""
    return clean.missing_sessions(clean.clean_bars(raw_bars(spark, data_dir)))


def wide_quotes_to_clean_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download path end to end: land the wide file as long bars, then clean them."""
    landed = land_wide_quotes_job(spark, data_dir)
    return write_and_read(spark, clean.validate_bars(landed), output_path(spark, data_dir, "clean_wide_quotes"))


# The symbol a flat intraday download belongs to, and the exchange's zone.
SINGLE_SYMBOL = "JNVTW"
EXCHANGE_ZONE = "America/New_York"


def land_single_symbol_bars_job(spark: SparkSession, data_dir: str, ticker: str = SINGLE_SYMBOL, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """A flat one-symbol download tagged with its symbol, in exchange wall-clock time."""
    bars = canonical_bars(spark.read.parquet(table_path(data_dir, "single_symbol_bars")), ticker, zone)
    return write_and_read(spark, bars, output_path(spark, data_dir, "landed_single_symbol"), order_by=("date",))


def single_symbol_to_clean_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-symbol path end to end: land, then clean."""
    landed = land_single_symbol_bars_job(spark, data_dir)
    return write_and_read(spark, clean.validate_bars(landed), output_path(spark, data_dir, "clean_single_symbol"), order_by=("date",))


def trade_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "trade_prints"))


def resample_trades_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OHLCV bars per symbol from trade prints."""
    return resample_prints(trade_prints(spark, data_dir), "hour")


# Bar lengths compared by their volatility.
COMPARED_INTERVALS = ("5m", "15m", "1h", "90m", "1d")


def volatility_by_interval_job(spark: SparkSession, data_dir: str, intervals: Sequence[str] = COMPARED_INTERVALS) -> DataFrame:
    """Each symbol's volatility from bars of several lengths, to choose one at which trading noise no longer inflates it."""
    return volatility_by_interval(trade_prints(spark, data_dir), intervals)


def ingest_trade_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars from trade prints, landed as a raw bar table."""
    daily = resample_prints(trade_prints(spark, data_dir), "day")
    return write_and_read(spark, daily, output_path(spark, data_dir, "trade_daily_bars"))


def daily_rv20_from_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's 20-bar annualised volatility per trading day, from trade-built daily bars."""
    daily = ingest_trade_bars_job(spark, data_dir)
    feats = features_in(spark, daily, FeatureSettings(rv_windows=(20,), vol_windows=()))
    return feats.select("ticker", "date", "close", "log_return", "rv_20")


def intraday_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility and volume features over hourly bars built from trade prints."""
    hourly = resample_prints(trade_prints(spark, data_dir), "hour")
    feats = features_in(spark, hourly)
    return feats.select(
        "ticker", "date", "close", "log_return", "rv_10", "rv_20", "rv_60",
        "vol_mean_10", "vol_std_10", "vol_mean_20", "vol_std_20", "fwd_rv_5",
    )

