"""Diagnostics of labelled features: how persistent regimes are and how the model inputs drift over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.plans.baselines import model_matrix
from voltide.operators.quantiles import quantiles_of_summaries, quantiles_up_to, summarize_values
from voltide.operators.regimes import quantile_grid
from voltide.plans.features import build_features_job, complete_rows
from voltide.settings import DEFAULT_SETTINGS
from voltide.settings import MODEL_FEATURES
from voltide.sources.sinks import write_and_read
from voltide.workspace import output_path


def regime_transitions(labelled: DataFrame) -> DataFrame:
    """Counts of (regime, next regime) over consecutive labelled rows of each ticker, with the share per starting regime.

    Pairs where either row has no regime are left out.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    pairs = labelled.select(F.col("regime").alias("from_regime"), F.lead("regime").over(w).alias("to_regime"))
    pairs = pairs.filter(F.col("from_regime").isNotNull() & F.col("to_regime").isNotNull())
    counts = pairs.groupBy("from_regime", "to_regime").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("from_regime"))
    return counts.withColumn("share", F.col("n") / total)


def regime_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each regime is followed by each other regime on a ticker's next labelled bar."""
    return regime_transitions(build_features_job(spark, data_dir))


def feature_drift(matrix: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Per calendar year and model feature: rows, mean and population deviation."""
    names = F.array(*[F.lit(f) for f in features])
    exploded = matrix.select(F.year("date").alias("year"), F.posexplode("features").alias("pos", "value"))
    stats = exploded.groupBy("year", "pos").agg(
        F.count("value").alias("rows"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )
    return stats.select("year", F.element_at(names, F.col("pos") + 1).alias("feature"), "rows", "mean", "std")


def feature_drift_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean and deviation of the thirteen model features, to see how far later years drift from training."""
    return feature_drift(model_matrix(spark, data_dir))


def regime_runs(labelled: DataFrame) -> DataFrame:
    """Runs of consecutive labelled bars of one ticker in one regime; a bar without a regime ends a run."""
    w = Window.partitionBy("ticker").orderBy("date")
    starts = F.when(F.col("regime").isNull(), 0).when(F.lag("regime").over(w).eqNullSafe(F.col("regime")), 0).otherwise(1)
    marked = labelled.select("ticker", "date", "regime", starts.alias("_start"))
    runs = marked.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.filter(F.col("regime").isNotNull())
        .groupBy("ticker", "_run", "regime")
        .agg(F.count("*").alias("length"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .drop("_run")
    )


def regime_duration(labelled: DataFrame) -> DataFrame:
    """Per regime: number of runs, bars in them, and mean and longest run length."""
    return regime_runs(labelled).groupBy("regime").agg(
        F.count("*").alias("runs"),
        F.sum("length").alias("bars"),
        F.avg("length").alias("mean_length"),
        F.max("length").alias("max_length"),
    )


def regime_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long a regime lasts once it starts: runs of consecutive bars per ticker, summarised per regime."""
    return regime_duration(build_features_job(spark, data_dir))


def regime_edges_stability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regime cut points refitted at the end of every year the complete rows span, to show how far they move.

    All years come from one pass over the labels.  A year whose labels give fewer than three distinct edges has none.
    """
    label, rows = DEFAULT_SETTINGS.label_col, complete_rows(spark, data_dir)
    span = rows.agg(F.year(F.min("date")), F.year(F.max("date"))).first()
    years = range(span[0], span[1] + 1) if span[0] is not None else [0]
    year = F.year("date")
    last_day = F.make_date(year, F.lit(12), F.lit(31)).cast("timestamp_ntz")
    fits = quantiles_up_to(rows, label, quantile_grid(DEFAULT_SETTINGS.n_regimes), F.when(F.col("date") <= last_day, year).otherwise(year + 1), years)
    edges = F.array_sort(F.array_distinct("values"))
    return fits.select(F.col("cutoff").alias("train_end_year"), F.when(F.size(edges) >= 3, edges).alias("edges"), F.col("n").alias("n_labels"))


def regime_edges_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate regime cut points of every span of years, merged from one stored summary per year."""
    yearly = summarize_values(complete_rows(spark, data_dir), DEFAULT_SETTINGS.label_col, F.year("date"))
    yearly = write_and_read(spark, yearly, output_path(spark, data_dir, "yearly_labels"), ("period",))
    # One row per year.
    years = F.array(*[F.lit(r[0]) for r in yearly.select("period").collect()]).cast("array<int>")
    spans = yearly.withColumn("first_year", F.explode(F.filter(years, lambda y: y <= F.col("period"))))
    spans = spans.withColumn("last_year", F.explode(F.filter(years, lambda y: y >= F.col("period"))))
    found = quantiles_of_summaries(spans, quantile_grid(DEFAULT_SETTINGS.n_regimes), ["first_year", "last_year"])
    return found.select("first_year", "last_year", F.col("n").alias("n_labels"), F.col("values").alias("edges"))
