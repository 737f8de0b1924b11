"""Model input assembly, scaling, class weights and the two baseline classifiers on MLlib.

Both models are saved as ``PipelineModel``s whose first stage turns the
``features`` array into model columns; for the logistic model that stage also
applies the training means and deviations, so the scaling is saved with it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.operators.forest import grow
from voltide.settings import MODEL_FEATURES

# Forest settings of the baseline: 300 trees of depth 8, seed 42.
FOREST_TREES = 300
FOREST_DEPTH = 8
FOREST_SEED = 42

# Model inputs are chosen by name: these prefixes plus the asset's own return.
FEATURE_PREFIXES = ("rv_", "vol_", "vix_")


def select_features(df: DataFrame) -> list[str]:
    """Model input columns in table order: names starting ``rv_``, ``vol_`` or ``vix_``, and ``log_return``.

    ``volume`` and the forward labels (``fwd_rv_*``) do not match.
    """
    return [c for c in df.columns if c == "log_return" or c.startswith(FEATURE_PREFIXES)]


def is_complete(features: Sequence[str] = MODEL_FEATURES, target: str = "regime") -> Column:
    """True for rows with a target and every feature."""
    cond = F.col(target).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def model_matrix(rows: DataFrame, features: Sequence[str] = MODEL_FEATURES, target: str = "regime") -> DataFrame:
    """``ticker``, ``date``, ``split``, target and the feature array; rows with a null target or feature are left out."""
    cond = is_complete(features, target)
    arr = F.array(*[F.col(f).cast("double") for f in features]).alias("features")
    return rows.filter(cond).select("ticker", "date", "split", F.col(target).cast("int").alias(target), arr)


def left_out_rows(rows: DataFrame, features: Sequence[str] = MODEL_FEATURES, target: str = "regime") -> int:
    """Number of rows ``model_matrix`` leaves out for a null target or feature."""
    return rows.filter(~is_complete(features, target)).count()


def scaling_stats(matrix: DataFrame, width: int = len(MODEL_FEATURES)) -> list[tuple[float, float]]:
    """Training mean and population deviation per feature position; a zero deviation becomes 1."""
    train = matrix.filter(F.col("split") == "train")
    aggs = []
    for i in range(width):
        aggs += [F.avg(F.col("features")[i]).alias(f"m{i}"), F.stddev_pop(F.col("features")[i]).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    stats = []
    for i in range(width):
        m, s = row[f"m{i}"], row[f"s{i}"]
        if m is None:
            raise ValueError("no training rows to scale on")
        stats.append((float(m), float(s) if s else 1.0))
    return stats


def _num(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def feature_stage(width: int, stats: Sequence[tuple[float, float]] | None = None) -> SQLTransformer:
    """Unpack ``features`` into ``f0..f{width-1}``, scaled to z-scores when ``stats`` is given."""
    cols = []
    for i in range(width):
        x = f"features[{i}]"
        if stats is not None:
            m, s = stats[i]
            x = f"({x} - {_num(m)}) / {_num(s)}"
        cols.append(f"{x} AS f{i}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(cols)} FROM __THIS__")


def scaled_features(matrix: DataFrame, stats: Sequence[tuple[float, float]]) -> DataFrame:
    """``scaled`` array of z-scores computed with the given training statistics."""
    arr = F.array(*[(F.col("features")[i] - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(stats)])
    return matrix.select("ticker", "date", "split", arr.alias("scaled"))


def class_weights(matrix: DataFrame, target: str = "regime") -> DataFrame:
    """Per training class: its rows and the weight ``n / (k * rows)`` that equalises class totals.

    The window spans the per-class counts, one row per class.
    """
    train = matrix.filter(F.col("split") == "train")
    counts = train.groupBy(target).agg(F.count("*").alias("rows"))
    every = Window.partitionBy(F.lit(0))
    w = F.sum("rows").over(every) / (F.count("*").over(every) * F.col("rows"))
    return counts.select(target, "rows", w.alias("weight"))


def _assembler(width: int) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"f{i}" for i in range(width)], outputCol="vec")


def fit_logistic(matrix: DataFrame, width: int = len(MODEL_FEATURES), target: str = "regime", max_iter: int = 2000, tol: float = 1e-10, c: float = 1.0) -> PipelineModel:
    """Multinomial logistic regression on standardised training features.

    Minimises ``0.5 * |W|^2 + c * sum of log-loss``: MLlib's objective is the mean
    loss plus ``regParam / 2 * |W|^2``, so ``regParam = 1 / (c * n)`` gives the same
    optimum.  Intercepts are not penalised.
    """
    stats = scaling_stats(matrix, width)
    train = matrix.filter(F.col("split") == "train").withColumn("label", F.col(target).cast("double"))
    n = train.count()
    lr = LogisticRegression(
        featuresCol="vec",
        labelCol="label",
        family="multinomial",
        regParam=1.0 / (c * n),
        elasticNetParam=0.0,
        standardization=False,
        maxIter=max_iter,
        tol=tol,
    )
    return Pipeline(stages=[feature_stage(width, stats), _assembler(width), lr]).fit(train)


def fit_forest(
    matrix: DataFrame,
    width: int = len(MODEL_FEATURES),
    target: str = "regime",
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    seed: int = FOREST_SEED,
) -> PipelineModel:
    """Class-balanced random forest on unscaled training features.

    Each split tries the square root of the feature count, rounded down.
    """
    train = matrix.filter(F.col("split") == "train").withColumn("label", F.col(target).cast("double"))
    weights = {r[target]: r["weight"] for r in class_weights(matrix, target).collect()}
    stages = [feature_stage(width), _assembler(width)]
    inputs = PipelineModel(stages).transform(train).select(
        F.xxhash64("ticker", "date", "features").alias("row"), F.col("label").cast("int").alias("label"), vector_to_array("vec").alias("inputs"))
    return PipelineModel([*stages, grow(inputs, width, weights, trees, depth, math.isqrt(width), seed)])


def predict(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("ticker", "date", "regime")) -> DataFrame:
    """Class probabilities in ascending class order and the most probable class (the smallest on a tie)."""
    scored = model.transform(rows)
    cols = [c for c in keep if c in rows.columns]
    return scored.select(
        *cols,
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability").alias("probability"),
    )


def logistic_terms(spark: SparkSession, model: PipelineModel, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Weights and intercept per class as ``(regime, term, value)``; intercepts shifted to sum to zero."""
    lr = model.stages[-1]
    coef = lr.coefficientMatrix.toArray()
    icpt = list(lr.interceptVector.toArray())
    shift = sum(icpt) / len(icpt)
    rows = []
    for k in range(coef.shape[0]):
        for j, name in enumerate(features):
            rows.append((k, name, float(coef[k, j])))
        rows.append((k, "intercept", float(icpt[k] - shift)))
    return spark.createDataFrame(rows, "regime int, term string, value double")


def forest_importances(spark: SparkSession, model: PipelineModel, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Impurity importances (normalised to sum 1) ranked from 1, ties by feature name."""
    imp = model.stages[-1].featureImportances.toArray()
    rows = sorted(((name, float(imp[i])) for i, name in enumerate(features)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)], "feature string, importance double, rank int")


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
