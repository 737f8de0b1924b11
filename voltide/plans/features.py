"""Jobs that add features, forward labels and regimes to clean bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators import as_known, clean
from voltide.operators.corrections import BAR_KEYS, DELETED, merge_keyed, upsert_bars
from voltide.operators.features import features_in, features_near, drop_incomplete, drop_warmup, forward_labels
from voltide.operators.quantiles import grouped_quantiles
from voltide.operators.regimes import assign_regimes, edges_frame, fit_approx_edges, fit_regime_edges, quantile_grid
from voltide.plans.bars import clean_table, raw_bars, upsert_bar_corrections_job
from voltide.plans.market import market_context_job, merge_context
from voltide.settings import DEFAULT_SETTINGS, MODEL_FEATURES, FeatureSettings
from voltide.sources.bars import ntz_literal
from voltide.sources.sinks import write_and_read, write_series
from voltide.workspace import output_path, run_path, table_path

# Labelling cut-off: regime edges are fitted on labels dated up to this instant.
TRAIN_END = "2021-12-31"

REFRESH_COLUMNS = [
    "ticker", "date", "close", "volume", "log_return", "rv_10", "rv_20", "rv_60",
    "vol_mean_10", "vol_std_10", "vol_mean_20", "vol_std_20", "fwd_rv_5",
]


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bars, stored by ticker, so that features over them need no shuffle."""
    return write_series(spark, clean.clean_bars(raw_bars(spark, data_dir)), output_path(spark, data_dir, "stored_bars"))


def add_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing return, volatility and volume features and the forward label on every clean bar."""
    return features_in(spark, stored_bars(spark, data_dir))


def features_as_known_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's trailing features from what had landed within 48 hours of its date, to judge models without hindsight."""
    return as_known.features_as_known(raw_bars(spark, data_dir))


def drop_warmup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with complete windows and label (library variant)."""
    return drop_warmup(features_in(spark, clean_table(spark, data_dir)))


def complete_rows(spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Merged bars with features, kept when the script variant's columns are all present; written once."""
    feats = features_in(spark, market_context_job(spark, data_dir), settings)
    return write_and_read(spark, drop_incomplete(feats, settings), output_path(spark, data_dir, "complete_features"), order_by=None)


def labelled_features(
    spark: SparkSession,
    data_dir: str,
    train_end: str = TRAIN_END,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    clamp: bool = False,
    name: str = "labelled_features",
) -> tuple[DataFrame, list[float], int]:
    """Complete rows labelled with regimes whose edges are fitted on rows up to ``train_end``; written."""
    rows = complete_rows(spark, data_dir, settings)
    return label_rows(spark, rows, output_path(spark, data_dir, name), train_end, settings, clamp)


def label_rows(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    train_end: str = TRAIN_END,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    clamp: bool = False,
    ordered: bool = True,
) -> tuple[DataFrame, list[float], int]:
    """Fit edges on ``rows`` up to ``train_end``, label every row and write the result to ``path``.

    ``ordered`` writes the table sorted by ticker and date, for tables that are published.
    """
    edges, n = fit_regime_edges(rows, settings.label_col, train_end, settings.n_regimes)
    out = assign_regimes(rows, settings.label_col, edges, clamp)
    return write_and_read(spark, out, path, ("ticker", "date") if ordered else None), edges, n


def build_features_job(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """Complete labelled feature rows with regimes cut at training-period quantiles, written."""
    return labelled_features(spark, data_dir, train_end)[0]


def regime_edges_job(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """The regime cut points fitted on the complete training rows, with the label count."""
    rows = complete_rows(spark, data_dir)
    edges, n = fit_regime_edges(rows, DEFAULT_SETTINGS.label_col, train_end, DEFAULT_SETTINGS.n_regimes)
    return edges_frame(spark, edges, n)


def approx_regime_edges_job(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """Regime cut points within 0.1% rank error, for label sets too large for exact quantiles."""
    rows = complete_rows(spark, data_dir)
    edges, n = fit_approx_edges(rows, DEFAULT_SETTINGS.label_col, train_end, DEFAULT_SETTINGS.n_regimes)
    return edges_frame(spark, edges, n)


def library_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features_in(spark, clean_table(spark, data_dir))
    return write_and_read(spark, feats, output_path(spark, data_dir, "library_features"), order_by=None)


def add_regimes_job(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """Every feature row labelled with edges fitted on all non-null training labels (library variant)."""
    feats = library_features(spark, data_dir)
    edges, _ = fit_regime_edges(feats, DEFAULT_SETTINGS.label_col, train_end)
    return assign_regimes(feats, DEFAULT_SETTINGS.label_col, edges)


def library_regime_edges_job(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """The library variant's cut points, fitted before any incomplete row is dropped."""
    feats = library_features(spark, data_dir)
    edges, n = fit_regime_edges(feats, DEFAULT_SETTINGS.label_col, train_end)
    return edges_frame(spark, edges, n)


def library_labelled_features_job(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """Library path end to end: features, warm-up rows dropped, regimes fitted on what remains; written."""
    rows = write_and_read(spark, drop_warmup(features_in(spark, clean_table(spark, data_dir))), output_path(spark, data_dir, "warm_features"), order_by=None)
    edges, _ = fit_regime_edges(rows, DEFAULT_SETTINGS.label_col, train_end)
    out = assign_regimes(rows, DEFAULT_SETTINGS.label_col, edges)
    return write_and_read(spark, out, output_path(spark, data_dir, "library_labelled_features"))


def regimes_clamped_job(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """build_features' regimes with labels beyond the training range clamped to the end regimes."""
    out, _, _ = labelled_features(spark, data_dir, train_end, clamp=True, name="labelled_features_clamped")
    return out.select("ticker", "date", "fwd_rv_5", "regime")


def regime_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per regime of the labelled table, rows without a regime included."""
    out = build_features_job(spark, data_dir)
    return out.groupBy("regime").agg(F.count("*").alias("n"))


def multi_horizon_labels_job(spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = (5, 10, 20)) -> DataFrame:
    """Forward realised-volatility labels for several horizons in one pass."""
    out = forward_labels(clean_table(spark, data_dir), horizons)
    return out.select("ticker", "date", *[f"fwd_rv_{h}" for h in horizons])


def adjusted_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return and volatility features on split- and dividend-adjusted prices."""
    adjusted = clean.adjust_prices(clean_table(spark, data_dir))
    feats = features_in(spark, adjusted)
    return feats.select("ticker", "date", "close", "log_return", "rv_10", "rv_20", "rv_60", "fwd_rv_5")


def model_ready_rows(merged: DataFrame) -> DataFrame:
    """Merged bars with features whose thirteen model inputs are all present."""
    feats = features_in(merged.sparkSession, merged)
    cond = F.lit(True)
    for f in MODEL_FEATURES:
        cond = cond & F.col(f).isNotNull()
    return feats.filter(cond)


def latest_rows(ready: DataFrame) -> DataFrame:
    """Each ticker's latest model-ready bar with its feature array."""
    arr = F.array(*[F.col(f).cast("double") for f in MODEL_FEATURES])
    latest = ready.groupBy("ticker").agg(F.max_by(F.struct(F.col("date"), arr.alias("features")), "date").alias("r"))
    return latest.select("ticker", "r.date", "r.features")


def latest_feature_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most recent bar with all thirteen model features, the input of a daily scoring run."""
    return latest_rows(model_ready_rows(market_context_job(spark, data_dir)))


def removed_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` marked as present, and rows marked as deleted for the ``keys`` that they lack."""
    gone = keys.join(rows, keys.columns, "left_anti").distinct().withColumn(DELETED, F.lit(True))
    return rows.withColumn(DELETED, F.lit(False)).unionByName(gone, allowMissingColumns=True)


def refresh_features(spark: SparkSession, target: str, clean_bars: DataFrame, changed: DataFrame, batch: int | None = None) -> DataFrame:
    """Bring the feature table up to date after the bars named by ``changed`` were added, revised or removed."""
    changed = changed.select("ticker", "date").where(F.col("ticker").isNotNull())
    fresh = features_near(clean_bars, changed).select(*REFRESH_COLUMNS)
    return merge_keyed(spark, target, removed_rows(fresh, changed), BAR_KEYS, batch)


def incremental_feature_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the correction batch to the clean table, then recompute the features of the rows near corrected bars."""
    run = run_path(spark, data_dir, "refreshed_features")
    base = upsert_bars(spark, f"{run}/bars", clean.clean_bars(raw_bars(spark, data_dir)))
    merge_keyed(spark, f"{run}/features", features_in(spark, base).select(*REFRESH_COLUMNS, F.lit(False).alias(DELETED)), BAR_KEYS)
    batch = clean.latest_versions(raw_bars(spark, data_dir, "bar_corrections"))
    return refresh_features(spark, f"{run}/features", upsert_bars(spark, f"{run}/bars", batch), batch)


def regime_edges_by_ticker_group_job(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """The regime cut points of each group of tickers, to judge whether the pooled ones suit every group.

    Tickers without a group share the null group; edges are null where fewer than three differ.
    """
    label = DEFAULT_SETTINGS.label_col
    rows = complete_rows(spark, data_dir).where(F.col("date") <= ntz_literal(train_end)).select("ticker", label)
    groups = spark.read.parquet(table_path(data_dir, "ticker_groups")).select("ticker", "group")
    found = grouped_quantiles(rows.join(groups, "ticker", "left"), label, quantile_grid(DEFAULT_SETTINGS.n_regimes), by="group")
    edges = F.array_sort(F.array_distinct("values"))
    return found.select("group", F.col("n").alias("n_labels"), F.when(F.size(edges) >= 3, edges).alias("edges"))


def regime_changes(before: DataFrame, after: DataFrame, label: str = DEFAULT_SETTINGS.label_col) -> DataFrame:
    """Rows of two labelled tables that were added, removed or moved to another regime, with both sides' labels."""
    old = before.select("ticker", "date", F.struct(label, "regime").alias("old"))
    new = after.select("ticker", "date", F.struct(label, "regime").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old.regime").eqNullSafe(F.col("new.regime")), "changed")
    return old.join(new, ["ticker", "date"], "outer").withColumn("change", change).where(F.col("change").isNotNull()).select(
        "ticker", "date", "change",
        F.col(f"old.{label}").alias(f"old_{label}"), F.col("old.regime").alias("old_regime"),
        F.col(f"new.{label}").alias(f"new_{label}"), F.col("new.regime").alias("new_regime"),
    )


def corrected_rows(spark: SparkSession, data_dir: str, edges: list[float]) -> DataFrame:
    """Complete rows over the corrected bars, labelled with given edges so that regimes keep their meaning."""
    merged = merge_context(spark, data_dir, upsert_bar_corrections_job(spark, data_dir), "corrected_context")
    return assign_regimes(drop_incomplete(features_in(spark, merged)), DEFAULT_SETTINGS.label_col, edges)


def restated_regimes_job(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """Labelled rows whose regime a correction batch changed, under the edges fitted before it."""
    before, edges, _ = labelled_features(spark, data_dir, train_end)
    return regime_changes(before, corrected_rows(spark, data_dir, edges))
