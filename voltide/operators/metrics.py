"""Evaluation of class predictions: confusion counts, per-class report, F1 and ROC AUC.

Each metric takes a predictions table (``model``, actual class, predicted
class, class probabilities), so it is equally usable on logged predictions and
on fresh model output.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.sources.sinks import write_and_read
from voltide.workspace import shared_root

# Score buckets of the approximate AUC; probabilities lie in [0, 1].
APPROX_AUC_BUCKETS = 1 << 16


def labelled(preds: DataFrame, actual: str = "regime") -> DataFrame:
    """Prediction rows whose actual class is known."""
    return preds.filter(F.col(actual).isNotNull())


def confusion_counts(preds: DataFrame, actual: str = "regime", predicted: str = "prediction", model: str = "model") -> DataFrame:
    """One row per model and (actual, predicted) pair of its classes, zero cells included.

    A model's classes are the union of its actual and predicted values; there
    are only a handful per model, so the class grid is tiny.
    """
    rows = labelled(preds, actual)
    counts = rows.groupBy(model, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(F.count("*").alias("n"))
    classes = (
        counts.select(model, F.explode(F.array("actual", "predicted")).alias("c"))
        .groupBy(model)
        .agg(F.array_sort(F.collect_set("c")).alias("classes"))
    )
    grid = classes.select(model, F.explode("classes").alias("actual"), "classes").select(
        model, "actual", F.explode("classes").alias("predicted")
    )
    return grid.join(counts, [model, "actual", "predicted"], "left").select(
        model, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def confusion_arrays(confusion: DataFrame, model: str = "model") -> DataFrame:
    """Per model: ``classes`` as strings and ``confusion_matrix`` with actual classes as rows, both in class order."""
    rows = confusion.groupBy(model, "actual").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("predicted", "n"))), lambda x: x["n"]).alias("row")
    )
    return rows.groupBy(model).agg(
        F.transform(F.array_sort(F.collect_list("actual")), lambda c: c.cast("string")).alias("classes"),
        F.transform(F.array_sort(F.collect_list(F.struct("actual", "row"))), lambda x: x["row"]).alias("confusion_matrix"),
    )


def per_class_counts(confusion: DataFrame, model: str = "model") -> DataFrame:
    """Per (model, class): correct predictions, predictions of the class and its support, in one aggregation."""
    sides = confusion.select(
        model,
        F.explode(
            F.array(
                F.struct(F.col("actual").alias("c"), F.col("n").alias("support"), F.lit(0).cast("bigint").alias("pred"),
                         F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).cast("bigint").alias("tp")),
                F.struct(F.col("predicted").alias("c"), F.lit(0).cast("bigint").alias("support"), F.col("n").alias("pred"),
                         F.lit(0).cast("bigint").alias("tp")),
            )
        ).alias("s"),
    )
    return sides.groupBy(model, F.col("s.c").alias("class")).agg(
        F.sum("s.tp").alias("tp"), F.sum("s.pred").alias("pred"), F.sum("s.support").alias("support")
    )


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def class_scores(confusion: DataFrame, model: str = "model") -> DataFrame:
    """Precision, recall, F1 and support per class; any 0/0 counts as 0."""
    c = per_class_counts(confusion, model)
    p = _ratio(F.col("tp"), F.col("pred"))
    r = _ratio(F.col("tp"), F.col("support"))
    c = c.withColumns({"precision": p, "recall": r})
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return c.withColumn("f1", f1)


def classification_report(confusion: DataFrame, model: str = "model") -> DataFrame:
    """Class rows plus ``accuracy``, ``macro avg`` and ``weighted avg`` rows per model."""
    cs = class_scores(confusion, model)
    classes = cs.select(
        model, F.col("class").cast("string").alias("label"), "precision", "recall", "f1", F.col("support").cast("bigint").alias("support")
    )
    total = F.sum("support")
    summary = cs.groupBy(model).agg(
        (F.sum("tp") / total).alias("accuracy"),
        F.avg("precision").alias("m_p"),
        F.avg("recall").alias("m_r"),
        F.avg("f1").alias("m_f"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("w_p"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("w_r"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("w_f"),
        total.cast("bigint").alias("support"),
    )
    nul = F.lit(None).cast("double")
    extra = summary.select(
        model,
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("label"), nul.alias("precision"), nul.alias("recall"), F.col("accuracy").alias("f1")),
                F.struct(F.lit("macro avg").alias("label"), F.col("m_p").alias("precision"), F.col("m_r").alias("recall"), F.col("m_f").alias("f1")),
                F.struct(F.lit("weighted avg").alias("label"), F.col("w_p").alias("precision"), F.col("w_r").alias("recall"), F.col("w_f").alias("f1")),
            )
        ).alias("s"),
        "support",
    ).select(model, "s.label", "s.precision", "s.recall", "s.f1", "support")
    return classes.unionByName(extra)


def f1_scores(confusion: DataFrame, model: str = "model") -> DataFrame:
    """Macro F1 (the headline) next to the support-weighted F1 per model."""
    cs = class_scores(confusion, model)
    return cs.groupBy(model).agg(
        F.avg("f1").alias("f1_macro"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1_weighted"),
    )


def accuracy(confusion: DataFrame, model: str = "model") -> DataFrame:
    return confusion.groupBy(model).agg(
        (F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)) / F.sum("n")).alias("accuracy")
    )


# ---------------------------------------------------------------- ROC AUC


def ovr_scores(preds: DataFrame, actual: str = "regime", prob: str = "probability", model: str = "model", min_classes: int = 3) -> DataFrame:
    """One row per prediction and class position: ``score`` and whether the row is a positive of that class."""
    rows = labelled(preds, actual).filter(F.size(prob) >= min_classes)
    return rows.select(model, F.col(actual).alias("actual"), F.posexplode(prob).alias("class", "score")).select(
        model, "class", "score", (F.col("actual") == F.col("class")).alias("positive")
    )


def binary_scores(preds: DataFrame, actual: str = "regime", prob: str = "probability", model: str = "model") -> DataFrame:
    """Two-class models: the second probability scored against class 1 (positive) and 0 (negative)."""
    rows = labelled(preds, actual).filter((F.size(prob) == 2) & F.col(actual).isin(0, 1))
    return rows.select(model, F.lit(1).alias("class"), F.col(prob)[1].alias("score"), (F.col(actual) == 1).alias("positive"))


def _bucket(score: Column, buckets: int) -> Column:
    return F.least(F.greatest(F.floor(score * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")


def _pos_neg(positive: Column) -> list[Column]:
    return [
        F.sum(F.when(positive, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(positive, 0).otherwise(1)).cast("bigint").alias("neg"),
    ]


def _finish(parts: DataFrame, keys: list[str]) -> DataFrame:
    out = parts.groupBy(*keys).agg(F.sum("contrib").alias("s"), F.sum("pos").alias("p"), F.sum("neg").alias("q"))
    return out.select(
        *keys, F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("s") / (F.col("p").cast("double") * F.col("q"))).alias("auc")
    )


def exact_auc(scored: DataFrame, keys: list[str] | None = None, ranges: int | None = None) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked right, ties counting a half.

    Counts are first aggregated per distinct score, and the distinct scores sorted into ranges of even size, so models
    that give most rows nearly the same score fill no task either.  The running count of negatives below each score is
    that of the ranges before it plus that within its range.  ``ranges`` sets their number, else Spark's settings do.
    """
    keys = keys or ["model", "class"]
    spark = scored.sparkSession
    per_score = scored.groupBy(*keys, "score").agg(*_pos_neg(F.col("positive")))
    per_score = per_score.repartitionByRange(*([ranges] if ranges else []), *keys, "score").withColumn("part", F.spark_partition_id())
    # Written, so that both uses see the same ranges.
    per_score = write_and_read(spark, per_score, f"{shared_root(spark)}/voltide/score_ranges", order_by=None)
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = per_score.groupBy(*keys, "part").agg(F.sum("neg").alias("size"))
    offsets = sizes.select(*keys, "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("neg_before"))
    within = Window.partitionBy(*keys, "part").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("neg_before") + F.coalesce(F.sum("neg").over(within), F.lit(0))
    parts = per_score.join(offsets, [*keys, "part"]).select(*keys, "pos", "neg", (F.col("pos") * (below + 0.5 * F.col("neg"))).cast("double").alias("contrib"))
    return _finish(parts, keys)


def approx_auc(scored: DataFrame, keys: list[str] | None = None, tolerance: float = 1e-3, buckets: int = APPROX_AUC_BUCKETS) -> DataFrame:
    """ROC AUC within ``tolerance`` of the exact value, from one aggregation into score buckets.

    Pairs that share a bucket count a half, which moves the result by at most
    ``sum(pos_b * neg_b) / (2 P N)``.  Groups whose bound exceeds the tolerance
    are recomputed exactly, so the tolerance always holds.
    """
    keys = keys or ["model", "class"]
    per_bucket = scored.groupBy(*keys, _bucket(F.col("score"), buckets).alias("bucket")).agg(*_pos_neg(F.col("positive")))
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(before), F.lit(0))
    parts = per_bucket.select(
        *keys, "pos", "neg",
        (F.col("pos") * (below + 0.5 * F.col("neg"))).cast("double").alias("contrib"),
        (F.col("pos") * F.col("neg").cast("double")).alias("tied"),
    )
    result = parts.groupBy(*keys).agg(F.sum("contrib").alias("s"), F.sum("pos").alias("p"), F.sum("neg").alias("q"), F.sum("tied").alias("t"))
    pq = F.col("p").cast("double") * F.col("q")
    result = result.select(
        *keys,
        F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("s") / pq).alias("auc"),
        F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("t") / (2 * pq)).otherwise(0.0).alias("bound"),
    )
    loose = [tuple(r) for r in result.filter(F.col("bound") > tolerance).select(*keys).collect()]
    if not loose:
        return result.select(*keys, "auc")
    redo = scored.join(result.filter(F.col("bound") > tolerance).select(*keys), keys, "left_semi")
    exact = exact_auc(redo, keys).withColumnRenamed("auc", "exact")
    return result.join(exact, keys, "left").select(*keys, F.coalesce("exact", "auc").alias("auc"))


def with_mean_row(per_class: DataFrame, model: str = "model") -> DataFrame:
    """Append one row per model with class null: the unweighted mean AUC, null when any class's AUC is null."""
    mean = per_class.groupBy(model).agg(
        F.lit(None).cast("int").alias("class"),
        F.when(F.count("auc") == F.count("*"), F.avg("auc")).alias("auc"),
    )
    return per_class.select(model, F.col("class").cast("int"), "auc").unionByName(mean)


def ovr_auc(preds: DataFrame, exact: bool = True, tolerance: float = 1e-3) -> DataFrame:
    """One-versus-rest AUC per (model, class) and the per-model mean row, for models with three or more classes."""
    scored = ovr_scores(preds)
    per_class = exact_auc(scored) if exact else approx_auc(scored, tolerance=tolerance)
    return with_mean_row(per_class)


def binary_auc(preds: DataFrame) -> DataFrame:
    """AUC of the second class's probability for two-class models."""
    return exact_auc(binary_scores(preds)).select("model", "auc")


def roc_auc(preds: DataFrame) -> DataFrame:
    """The headline AUC per model: binary for two-class models, else the one-versus-rest mean."""
    binary = binary_auc(preds)
    multi = ovr_auc(preds).filter(F.col("class").isNull()).select("model", "auc")
    return binary.unionByName(multi)


# Resamples behind an interval; the error in its quantiles is then about a quarter of a percent.
RESAMPLES = 4_000
RESAMPLE_BLOCK = 100


def _f1_macro(cells: np.ndarray) -> np.ndarray:
    """Macro F1 of confusion matrices (the last two axes); 0/0 counts as 0."""
    right = np.diagonal(cells, axis1=-2, axis2=-1)
    total = cells.sum(-1) + cells.sum(-2)
    return np.divide(2 * right, total, out=np.zeros(total.shape), where=total > 0).mean(-1)


def _difference_bounds(key: tuple, sessions: pd.DataFrame) -> pd.DataFrame:
    """95% bounds of one pair's difference in macro F1 when sessions are drawn anew."""
    classes = sorted({*sessions["regime"], *sessions["prediction"]})
    day, n_days = sessions["date"].factorize()[0], sessions["date"].nunique()
    cells = np.zeros((n_days, 2, len(classes), len(classes)))
    np.add.at(cells, (day, sessions["side"], np.searchsorted(classes, sessions["regime"]), np.searchsorted(classes, sessions["prediction"])), sessions["n"])
    rng, found = np.random.default_rng(0), []
    for _ in range(RESAMPLES // RESAMPLE_BLOCK):
        draws = rng.multinomial(n_days, np.full(n_days, 1 / n_days), RESAMPLE_BLOCK)
        f1 = _f1_macro((draws @ cells.reshape(n_days, -1)).reshape(-1, *cells.shape[1:]))
        found.append(f1[:, 0] - f1[:, 1])
    lower, upper = np.quantile(np.concatenate(found), [0.025, 0.975])
    return pd.DataFrame({"model_a": [key[0]], "model_b": [key[1]], "lower": [lower], "upper": [upper]})


def compare_models(preds: DataFrame) -> DataFrame:
    """Macro F1 of every two models with the same classes, their difference and its 95% interval.

    Symbols move together within a session, so whole sessions are resampled.  Predictions are first counted per session, and
    only these counts, a few for each session, meet in one task per pair of models.
    """
    conf = confusion_counts(preds)
    classes = conf.groupBy("model").agg(F.array_sort(F.collect_set("actual")).alias("classes"))
    scores = f1_scores(conf).select("model", "f1_macro").join(classes, "model")
    a, b = (scores.select(F.col("model").alias(f"model_{x}"), F.col("f1_macro").alias(f"f1_{x}"), "classes") for x in "ab")
    # One row per two models.
    pairs = a.join(b, "classes").where("model_a < model_b").drop("classes")
    counts = labelled(preds).groupBy("model", "date", F.col("regime").cast("int").alias("regime"), F.col("prediction").cast("int").alias("prediction")).agg(F.count("*").alias("n"))
    sides = [counts.join(pairs.select("model_a", "model_b"), F.col("model") == F.col(f"model_{x}")).withColumn("side", F.lit(i)) for i, x in enumerate("ab")]
    bounds = sides[0].union(sides[1]).drop("model").groupBy("model_a", "model_b").applyInPandas(_difference_bounds, "model_a string, model_b string, lower double, upper double")
    return pairs.join(bounds, ["model_a", "model_b"]).select("model_a", "model_b", "f1_a", "f1_b", (F.col("f1_a") - F.col("f1_b")).alias("difference"), "lower", "upper")


def calibration(preds: DataFrame, bins: int = 10, actual: str = "regime", prob: str = "probability", model: str = "model") -> DataFrame:
    """Per model, class and probability bin: rows, mean predicted probability and observed frequency of the class.

    Bins are ``[i / bins, (i + 1) / bins)``, the last one closed; one grouped
    aggregation with a map-side partial stage.
    """
    rows = labelled(preds, actual).select(model, F.col(actual).alias("actual"), F.posexplode(prob).alias("class", "score"))
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return rows.groupBy(model, "class", b.alias("bin")).agg(
        F.count("*").alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg(F.when(F.col("actual") == F.col("class"), 1.0).otherwise(0.0)).alias("observed"),
    )
