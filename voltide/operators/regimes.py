"""Regime edges fitted on training labels and the binning of labels into regimes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltide.functions.columns import regime_of
from voltide.operators.quantiles import approx_quantiles, exact_quantiles
from voltide.sources.bars import ntz_literal, require_columns


def quantile_grid(n_regimes: int) -> list[float]:
    """``n_regimes + 1`` evenly spaced probabilities from 0 to 1."""
    return [i / n_regimes for i in range(n_regimes + 1)]


def training_labels(df: DataFrame, label_col: str, train_end: datetime | str, date_col: str = "date") -> DataFrame:
    require_columns(df, [label_col, date_col], "labelled rows")
    return df.filter(F.col(date_col) <= ntz_literal(train_end)).select(label_col)


def fit_regime_edges(
    df: DataFrame,
    label_col: str,
    train_end: datetime | str,
    n_regimes: int = 3,
    date_col: str = "date",
) -> tuple[list[float], int]:
    """Exact quantile edges of the non-null labels dated on or before ``train_end``, pooled over tickers.

    Equal edges merge, so degenerate labels give fewer regimes; no label, or
    fewer than three distinct edges, is an error.
    """
    if label_col not in df.columns:
        raise ValueError(f"label column {label_col!r} not found")
    n, values = exact_quantiles(training_labels(df, label_col, train_end, date_col), label_col, quantile_grid(n_regimes))
    if n == 0:
        raise ValueError("the training slice has no non-null labels")
    edges = sorted(set(values))
    if len(edges) < 3:
        raise ValueError(f"not enough label variation for regimes: distinct edges {edges}")
    return edges, n


def fit_approx_edges(
    df: DataFrame,
    label_col: str,
    train_end: datetime | str,
    n_regimes: int = 3,
    accuracy: int = 10_000,
    date_col: str = "date",
) -> tuple[list[float], int]:
    """Approximate edges (rank error ``1/accuracy``) with exact ends; equal values are kept."""
    n, values = approx_quantiles(training_labels(df, label_col, train_end, date_col), label_col, quantile_grid(n_regimes), accuracy)
    if n == 0:
        raise ValueError("the training slice has no non-null labels")
    return values, n


def assign_regimes(df: DataFrame, label_col: str, edges: list[float], clamp: bool = False) -> DataFrame:
    """Add ``regime``: 0 for ``[e0, e1]``, i for ``(e_i, e_i+1]``; null outside the edges unless ``clamp``."""
    return df.withColumn("regime", regime_of(label_col, edges, clamp))


def edges_frame(spark: SparkSession, edges: list[float], n_labels: int) -> DataFrame:
    schema = T.StructType([T.StructField("edges", T.ArrayType(T.DoubleType())), T.StructField("n_labels", T.LongType())])
    return spark.createDataFrame([(list(map(float, edges)), int(n_labels))], schema)


def add_regimes(
    df: DataFrame,
    label_col: str,
    train_end: datetime | str,
    n_regimes: int = 3,
) -> DataFrame:
    """Fit edges on every non-null training label of ``df`` and label every row of it."""
    edges, _ = fit_regime_edges(df, label_col, train_end, n_regimes)
    return assign_regimes(df, label_col, edges)
