"""Jobs that build the market-volatility context and attach it to asset bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators import clean
from voltide.operators.corrections import BAR_KEYS, DELETED, merge_keyed, read_keyed
from voltide.operators.market import changed_dates, check_unique_dates, index_features, join_index, select_index
from voltide.plans.bars import clean_table, raw_bars
from voltide.settings import INDEX_COLS
from voltide.sources.bars import BAR_COLUMNS
from voltide.sources.sinks import write_and_read
from voltide.workspace import output_path, run_path


def index_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index features from the clean index bars; fails when the index has two rows on one date."""
    return context_of(spark, data_dir, raw_bars(spark, data_dir, "index_bars"))


def context_of(spark: SparkSession, data_dir: str, landed: DataFrame) -> DataFrame:
    """Index features of landed index bars."""
    series = select_index(clean.clean_bars(landed))
    path = output_path(spark, data_dir, "index_series")
    series = write_and_read(spark, series, path, order_by=None)
    check_unique_dates(series)
    return index_features(series)


def index_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market-volatility series: close, volume, log return and 10/20-row volatility."""
    return index_context(spark, data_dir)


def merge_context(spark: SparkSession, data_dir: str, clean_bars: DataFrame, name: str = "market_context") -> DataFrame:
    merged = join_index(clean_bars, index_context(spark, data_dir))
    return write_and_read(spark, merged, output_path(spark, data_dir, name))


def market_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean bar with the index context of its exact date, written as the merged table."""
    return merge_context(spark, data_dir, clean_table(spark, data_dir))


def revise_context(spark: SparkSession, target: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Bring a keyed merged table from one state of the index to the next; returns the rows that changed.

    Only bars on dates whose context changed are joined again and appended; all others stay as they are.
    """
    dates = write_and_read(spark, changed_dates(before, after), f"{target}-dates", order_by=None)
    bars = read_keyed(spark, target, BAR_KEYS).select(*BAR_COLUMNS).join(dates, "date", "left_semi")
    revised = write_and_read(spark, join_index(bars.select(*BAR_COLUMNS), after), f"{target}-revised", order_by=None)
    merge_keyed(spark, target, revised.withColumn(DELETED, F.lit(False)), BAR_KEYS)
    return revised


def revised_market_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset bars whose market context changed when index bars were sent again, after revising the merged table.

    The table starts from the first landing of each index bar; all later landings then arrive together.
    """
    landed, run = raw_bars(spark, data_dir, "index_bars"), run_path(spark, data_dir, "revised_context")
    # With negated arrival numbers the first landing of a bar counts as its last.
    before = write_and_read(spark, context_of(spark, data_dir, landed.withColumn("seq", -F.col("seq"))), f"{run}/before", order_by=None)
    after = write_and_read(spark, context_of(spark, data_dir, landed), f"{run}/after", order_by=None)
    merged = join_index(clean.clean_bars(raw_bars(spark, data_dir)), before)
    merge_keyed(spark, f"{run}/merged", merged.withColumn(DELETED, F.lit(False)), BAR_KEYS)
    return revise_context(spark, f"{run}/merged", before, after).select("ticker", "date", *INDEX_COLS)


def index_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many asset bars found no index row."""
    merged = market_context_job(spark, data_dir)
    return merged.agg(F.count("*").alias("bars"), F.count_if(F.col("vix_close").isNull()).alias("missing_index"))
