"""Splits, model inputs and the two baseline classifiers: fit, score, evaluate, save, report."""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.functions.columns import regime_of
from voltide.operators import metrics, models
from voltide.operators.splits import split_profile, split_train_test, split_train_val_test
from voltide.operators.features import drop_warmup
from voltide.plans.bars import intraday_features_job
from voltide.plans.features import TRAIN_END, complete_rows, corrected_rows, label_rows, labelled_features, latest_feature_rows_job
from voltide.settings import DEFAULT_SETTINGS, MODEL_FEATURES
from voltide.sources.bars import ntz_literal
from voltide.sources.sinks import write_and_read
from voltide.workspace import output_path, path_exists, run_path, shared_root

log = logging.getLogger(__name__)

# Split bounds of the baseline run (both inclusive) and the end of the validation year.
TEST_START = "2022-01-01"
VAL_END = "2022-12-31"
WALK_FORWARD_YEARS = (2022, 2023, 2024)

MODEL_NAMES = ("logreg", "rf")


def split_rows(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END, test_start: str = TEST_START) -> DataFrame:
    labelled, _, _ = labelled_features(spark, data_dir, train_end)
    return split_train_test(labelled, train_end, test_start)


def split_train_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows split by time into train and test; overlapping rows fail the job."""
    return split_rows(spark, data_dir).select("ticker", "date", "split")


def split_train_val_test_job(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END, val_end: str | None = VAL_END) -> DataFrame:
    """Labelled rows split by time into train, validation and test."""
    labelled, _, _ = labelled_features(spark, data_dir, train_end)
    return split_train_val_test(labelled, train_end, val_end).select("ticker", "date", "split")


def split_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and class balance of the train and test sets."""
    return split_profile(split_rows(spark, data_dir)).select("split", "regime", "n", "split_rows")


def matrix_from(rows: DataFrame, spark: SparkSession, path: str, counts: dict | None = None) -> DataFrame:
    """Model input rows, written; the number of rows left out for a null target or feature is logged and kept in ``counts``.

    The features are those that the labelled table has, chosen by name in table order.
    """
    chosen = models.select_features(rows)
    if not chosen:
        raise ValueError("the labelled rows have no column that is named like a feature")
    dropped = models.left_out_rows(rows, chosen)
    log.info("model matrix leaves out %d rows with a null target or feature", dropped)
    if counts is not None:
        counts["left_out_rows"] = dropped
    return write_and_read(spark, models.model_matrix(rows, chosen), path, order_by=None)


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_from(split_rows(spark, data_dir), spark, output_path(spark, data_dir, "model_matrix"))


def model_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, target regime and the thirteen features in their fixed order."""
    return model_matrix(spark, data_dir)


def standardize_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features as z-scores with training-only means and population deviations."""
    matrix = model_matrix(spark, data_dir)
    return models.scaled_features(matrix, models.scaling_stats(matrix))


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-regime training rows and the weight that equalises class totals."""
    return models.class_weights(model_matrix(spark, data_dir))


def model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, data_dir, f"models/{name}")


def fit_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic weights and zero-sum intercepts per regime; the scaled model is saved."""
    model = models.fit_logistic(model_matrix(spark, data_dir))
    models.save_model(model, model_dir(spark, data_dir, "logreg"))
    return models.logistic_terms(spark, model)


def fit_forest(spark: SparkSession, data_dir: str, matrix: DataFrame | None = None) -> PipelineModel:
    model = models.fit_forest(matrix if matrix is not None else model_matrix(spark, data_dir))
    models.save_model(model, model_dir(spark, data_dir, "rf"))
    return model


def fit_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the class-balanced forest; returns its feature importances."""
    return models.forest_importances(spark, fit_forest(spark, data_dir))


def _test_rows(matrix: DataFrame) -> DataFrame:
    return matrix.filter(F.col("split") == "test")


def predict_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the logistic model."""
    matrix = model_matrix(spark, data_dir)
    model = models.fit_logistic(matrix)
    return models.predict(model, _test_rows(matrix))


def predict_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the class-balanced forest."""
    matrix = model_matrix(spark, data_dir)
    return models.predict(fit_forest(spark, data_dir, matrix), _test_rows(matrix))


def forest_top_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen features ranked by the forest's impurity importance."""
    return fit_forest_job(spark, data_dir)


def _scores(preds: DataFrame) -> DataFrame:
    """Per model: macro F1, accuracy and the headline AUC of a predictions table."""
    conf = metrics.confusion_counts(preds)
    f1 = metrics.f1_scores(conf).select("model", "f1_macro")
    acc = metrics.accuracy(conf)
    auc = metrics.roc_auc(preds).withColumnRenamed("auc", "roc_auc")
    return f1.join(acc, "model").join(auc, "model", "left")


def fit_both(matrix: DataFrame, width: int = len(MODEL_FEATURES)) -> dict[str, PipelineModel]:
    """Fit the logistic model and the forest as concurrent Spark jobs; they share only the input."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        lr = pool.submit(models.fit_logistic, matrix, width)
        rf = pool.submit(models.fit_forest, matrix, width)
        return {"logreg": lr.result(), "rf": rf.result()}


def score_both(fitted: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    parts = [models.predict(m, rows).withColumn("model", F.lit(name)) for name, m in fitted.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_baselines_job(
    spark: SparkSession, data_dir: str, train_end: str = TRAIN_END, test_start: str = TEST_START
) -> DataFrame:
    """The whole baseline: label, split, fit both models, evaluate on test, save the models, write the report."""
    return train_on(split_rows(spark, data_dir, train_end, test_start), data_dir, train_end, test_start)


def train_on(rows: DataFrame, data_dir: str, train_end: str, test_start: str, variant: str = "") -> DataFrame:
    """Fit, score, save and report both baselines on split labelled rows, with whatever features these have.

    Models, predictions and the report of a ``variant`` are kept beside those of the main baselines.
    """
    spark, features = rows.sparkSession, models.select_features(rows)
    counts: dict = {}
    matrix = matrix_from(rows, spark, output_path(spark, data_dir, f"{variant}model_matrix"), counts)
    sizes = {r["split"]: r["n"] for r in matrix.groupBy("split").agg(F.count("*").alias("n")).collect()}
    fitted = fit_both(matrix, len(features))
    for name, m in fitted.items():
        models.save_model(m, model_dir(spark, data_dir, f"{variant}{name}"))
    preds = write_and_read(spark, score_both(fitted, _test_rows(matrix)), output_path(spark, data_dir, f"{variant}test_predictions"), None)
    matrix_col = metrics.confusion_arrays(metrics.confusion_counts(preds)).select("model", "confusion_matrix")
    classes = [str(r[0]) for r in matrix.filter(F.col("split") == "train").select("regime").distinct().orderBy("regime").collect()]
    summary = _scores(preds).join(matrix_col, "model").select(
        "model",
        F.lit(sizes.get("train", 0)).cast("bigint").alias("train_size"),
        F.lit(sizes.get("test", 0)).cast("bigint").alias("test_size"),
        F.lit(len(features)).alias("feature_count"),
        F.array(*[F.lit(f) for f in features]).alias("feature_cols"),
        F.lit(train_end).alias("train_end"),
        F.lit(test_start).alias("test_start"),
        F.array(*[F.lit(c) for c in classes]).alias("classes"),
        "confusion_matrix",
        "f1_macro",
        "accuracy",
        "roc_auc",
    )
    summary = write_and_read(spark, summary, output_path(spark, data_dir, f"{variant}baseline_summary"), ("model",))
    by_class: dict = {}
    for r in metrics.classification_report(metrics.confusion_counts(preds)).collect():
        by_class.setdefault(r["model"], {})[r["label"]] = {k: r[k] for k in ("precision", "recall", "f1", "support")}
    top = models.forest_importances(spark, fitted["rf"], features).orderBy("rank").limit(50)
    report = {
        "train_size": sizes.get("train", 0),
        "test_size": sizes.get("test", 0),
        "left_out_rows": counts["left_out_rows"],
        "feature_count": len(features),
        "feature_cols": features,
        "train_end": train_end,
        "test_start": test_start,
        "models": {
            r["model"]: {
                "f1_macro": r["f1_macro"],
                "roc_auc": r["roc_auc"],
                "accuracy": r["accuracy"],
                "classes": r["classes"],
                "confusion_matrix": r["confusion_matrix"],
                "class_report": by_class[r["model"]],
            }
            for r in summary.collect()
        },
    }
    report["models"].setdefault("rf", {})["top_features"] = {r["feature"]: r["importance"] for r in top.collect()}
    report_df = spark.createDataFrame([(json.dumps(report),)], "report string")
    report_df.coalesce(1).write.mode("overwrite").text(output_path(spark, data_dir, f"{variant}run_report"))
    return summary


# Bounds of the hourly baseline, whose trades span one year.
HOURLY_TRAIN_END = "2024-08-31"
HOURLY_TEST_START = "2024-09-01"


def hourly_regime_baselines_job(spark: SparkSession, data_dir: str, train_end: str = HOURLY_TRAIN_END, test_start: str = HOURLY_TEST_START) -> DataFrame:
    """Both baselines on hourly bars built from trades, without a market index."""
    rows = write_and_read(spark, drop_warmup(intraday_features_job(spark, data_dir)), output_path(spark, data_dir, "hourly_features"), order_by=None)
    labelled, _, _ = label_rows(spark, rows, output_path(spark, data_dir, "hourly_labelled_features"), train_end)
    summary = train_on(split_train_test(labelled, train_end, test_start), data_dir, train_end, test_start, "hourly_")
    return summary.select("model", "feature_cols", "train_size", "test_size", "f1_macro", "accuracy", "roc_auc")


def saved_models(spark: SparkSession, data_dir: str) -> dict[str, PipelineModel]:
    """Load the saved baseline models, running the baseline first if they are not there yet."""
    if not all(path_exists(spark, model_dir(spark, data_dir, n)) for n in MODEL_NAMES):
        train_baselines_job(spark, data_dir)
    return {n: models.load_model(model_dir(spark, data_dir, n)) for n in MODEL_NAMES}


def score_latest_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily scoring: the saved models' regime for each symbol's latest complete bar."""
    fitted = saved_models(spark, data_dir)
    latest = latest_feature_rows_job(spark, data_dir)
    scored = score_both(fitted, latest)
    out = scored.select("ticker", "model", "date", "prediction", "probability")
    return write_and_read(spark, out, output_path(spark, data_dir, "latest_scores"), ("ticker", "date", "model"))


# Bounds of a refit on longer history: its last training day, and the newest year, on which both versions are compared.
REFIT_TRAIN_END = "2023-12-31"
REFIT_TEST_START = "2024-01-01"


def saved_train_size(spark: SparkSession, data_dir: str) -> int:
    """Rows that the saved baselines were fitted on, from their run's report."""
    path = output_path(spark, data_dir, "run_report")
    if not path_exists(spark, path):
        train_baselines_job(spark, data_dir)
    return json.loads(spark.read.text(path, wholetext=True).first()[0])["train_size"]


def refit_baselines(spark: SparkSession, data_dir: str, target: str, train_end: str = REFIT_TRAIN_END, test_start: str = REFIT_TEST_START) -> DataFrame:
    """Compare the saved baselines with ones refitted on longer, corrected history, and save the better of each kind.

    Regimes keep the edges fitted before the corrections, so both versions predict the same classes.  The promoted
    models go to ``target/logreg`` and ``target/rf``; those of the baseline run stay as they are.  A tie keeps the saved one.
    """
    train_size = saved_train_size(spark, data_dir)
    saved = saved_models(spark, data_dir)
    _, edges, _ = labelled_features(spark, data_dir)
    rows = split_train_test(corrected_rows(spark, data_dir, edges), train_end, test_start)
    matrix = matrix_from(rows, spark, output_path(spark, data_dir, "refit_model_matrix"))
    sizes = {r["split"]: r["n"] for r in matrix.groupBy("split").agg(F.count("*").alias("n")).collect()}
    versions = {"saved": saved, "refitted": fit_both(matrix)}
    candidates = {f"{name} {version}": model for version, fitted in versions.items() for name, model in fitted.items()}
    scores = {r["model"]: r for r in evaluate_period(candidates, _test_rows(matrix)).collect()}
    out = []
    for name in MODEL_NAMES:
        # The saved version comes first, so it wins a tie.
        best = max(versions, key=lambda v: scores[f"{name} {v}"]["f1_macro"])
        models.save_model(versions[best][name], f"{target}/{name}")
        for version, size in (("saved", train_size), ("refitted", sizes["train"])):
            r = scores[f"{name} {version}"]
            out.append((name, version, size, sizes["test"], r["f1_macro"], r["accuracy"], r["roc_auc"], version == best))
    return spark.createDataFrame(out, "model string, version string, train_size long, test_size long, f1_macro double, accuracy double, roc_auc double, promoted boolean")


def refit_baselines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a correction batch: saved against refitted baselines on the newest year, and which of them to use from now on."""
    return refit_baselines(spark, data_dir, run_path(spark, data_dir, "promoted_models"))


def evaluate_period(fitted: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """Scores over ``rows``; predictions are written first, so that no metric scores them again."""
    spark = rows.sparkSession
    return _scores(write_and_read(spark, score_both(fitted, rows), f"{shared_root(spark)}/voltide/period_predictions", order_by=None))


def _walk_forward_year(spark: SparkSession, data_dir: str, rows: DataFrame, year: int) -> DataFrame:
    train_end = f"{year - 1}-12-31"
    labelled, _, _ = label_rows(spark, rows, output_path(spark, data_dir, f"labelled_features_{year}"), train_end, ordered=False)
    d = F.col("date")
    split = F.when(d <= ntz_literal(train_end), "train").when(
        (d >= ntz_literal(f"{year}-01-01")) & (d < ntz_literal(f"{year + 1}-01-01")), "test"
    )
    year_rows = labelled.withColumn("split", split).filter(F.col("split").isNotNull())
    matrix = matrix_from(year_rows, spark, output_path(spark, data_dir, f"walk_forward_matrix_{year}"))
    sizes = {r["split"]: r["n"] for r in matrix.groupBy("split").agg(F.count("*").alias("n")).collect()}
    scores = evaluate_period(fit_both(matrix), _test_rows(matrix)).select(
        F.lit(year).alias("year"),
        "model",
        F.lit(sizes.get("train", 0)).cast("bigint").alias("train_size"),
        F.lit(sizes.get("test", 0)).cast("bigint").alias("test_size"),
        "f1_macro",
        "accuracy",
        "roc_auc",
    )
    return write_and_read(spark, scores, output_path(spark, data_dir, f"walk_forward_{year}"), ("model",))


def walk_forward_evaluation_job(spark: SparkSession, data_dir: str, years: tuple[int, ...] = WALK_FORWARD_YEARS) -> DataFrame:
    """Refit edges and both models each year on all earlier rows and score the following year.

    The complete feature rows are built once; the years are independent, so
    their labelling and fits are submitted as concurrent Spark jobs.
    """
    rows = complete_rows(spark, data_dir)
    with ThreadPoolExecutor(max_workers=len(years)) as pool:
        parts = list(pool.map(lambda y: _walk_forward_year(spark, data_dir, rows, y), years))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_and_test_scores_job(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END, val_end: str = VAL_END) -> DataFrame:
    """Both baselines fitted on train, scored separately on the validation year and the later test period."""
    labelled, _, _ = labelled_features(spark, data_dir, train_end)
    rows = split_train_val_test(labelled, train_end, val_end)
    matrix = matrix_from(rows, spark, output_path(spark, data_dir, "validation_matrix"))
    fitted = fit_both(matrix)
    parts = []
    for split in ("validation", "test"):
        part = matrix.filter(F.col("split") == split)
        n = part.count()
        scores = evaluate_period(fitted, part).select(
            "model", F.lit(split).alias("split"), F.lit(n).cast("bigint").alias("rows"), "f1_macro", "accuracy", "roc_auc"
        )
        parts.append(scores)
    return parts[0].unionByName(parts[1])


# Logistic penalties (the factor of the summed log-loss) and forest depths to choose from.
LOGISTIC_C = (0.01, 1.0, 100.0)
FOREST_DEPTHS = (4, 8, 12)


def _candidate_f1(preds: DataFrame) -> dict[tuple[str, float], float]:
    """Macro F1 by model and setting."""
    rows = metrics.f1_scores(metrics.confusion_counts(preds, model="candidate"), model="candidate").collect()
    return {(r["candidate"]["model"], r["candidate"]["setting"]): r["f1_macro"] for r in rows}


def tune_baselines_job(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END, val_end: str = VAL_END) -> DataFrame:
    """Choose the logistic penalty and the forest depth on the validation year; score the chosen ones on the test period and save them."""
    labelled, _, _ = labelled_features(spark, data_dir, train_end)
    matrix = matrix_from(split_train_val_test(labelled, train_end, val_end), spark, output_path(spark, data_dir, "tuning_matrix"))
    with ThreadPoolExecutor(max_workers=2) as pool:
        fits = {("logreg", c): pool.submit(models.fit_logistic, matrix, c=c) for c in LOGISTIC_C}
        fits |= {("rf", float(d)): pool.submit(models.fit_forest, matrix, depth=d) for d in FOREST_DEPTHS}
        fitted = {k: f.result() for k, f in fits.items()}

    def scores(keys: list[tuple[str, float]], split: str) -> dict[tuple[str, float], float]:
        preds = None
        for name, setting in keys:
            part = models.predict(fitted[name, setting], matrix.filter(F.col("split") == split))
            part = part.withColumn("candidate", F.struct(F.lit(name).alias("model"), F.lit(setting).alias("setting")))
            preds = part if preds is None else preds.unionByName(part)
        # Counting reads the predictions more than once.
        return _candidate_f1(write_and_read(spark, preds.select("candidate", "regime", "prediction"), output_path(spark, data_dir, "tuning_predictions"), None))

    validation = scores(list(fitted), "validation")
    chosen = [min((k for k in fitted if k[0] == name), key=lambda k: (-validation.get(k, 0.0), k[1])) for name in MODEL_NAMES]
    test = scores(chosen, "test")
    for k in chosen:
        models.save_model(fitted[k], model_dir(spark, data_dir, f"tuned/{k[0]}"))
    rows = [(*k, validation.get(k), k in chosen, test.get(k)) for k in fitted]
    return spark.createDataFrame(rows, "model string, setting double, validation_f1 double, chosen boolean, test_f1 double")


FEATURE_SETS = {"bars_and_index": MODEL_FEATURES, "bars": [f for f in MODEL_FEATURES if not f.startswith("vix_")]}


def baselines_by_feature_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both baselines fitted and scored with and without the market-index features, on the same rows.

    The sets are independent, so their fits are submitted as concurrent Spark jobs.
    """
    matrix = model_matrix(spark, data_dir)
    sizes = {r["split"]: r["n"] for r in matrix.groupBy("split").agg(F.count("*").alias("n")).collect()}

    def scores(name: str) -> DataFrame:
        chosen = FEATURE_SETS[name]
        part = matrix.withColumn("features", F.array(*[F.col("features")[MODEL_FEATURES.index(f)] for f in chosen]))
        return evaluate_period(fit_both(part, len(chosen)), _test_rows(part)).select(
            F.lit(name).alias("feature_set"), "model", F.array(*[F.lit(f) for f in chosen]).alias("feature_cols"),
            *[F.lit(sizes.get(s, 0)).cast("bigint").alias(f"{s}_size") for s in ("train", "test")], "f1_macro", "accuracy", "roc_auc")

    with ThreadPoolExecutor(max_workers=len(FEATURE_SETS)) as pool:
        parts = list(pool.map(scores, FEATURE_SETS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def persistence_baseline_job(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END, test_start: str = TEST_START) -> DataFrame:
    """The forecast that volatility stays as it was over the last bars, scored on the test rows of the fitted baselines."""
    past = DEFAULT_SETTINGS.horizon
    settings = replace(DEFAULT_SETTINGS, rv_windows=(past, *DEFAULT_SETTINGS.rv_windows))
    labelled, edges, _ = labelled_features(spark, data_dir, train_end, settings, name="persistence_features")
    rows = _test_rows(split_train_test(labelled, train_end, test_start)).where(models.is_complete())
    preds = rows.select(F.lit("persistence").alias("model"), "regime", regime_of(f"rv_{past}", edges, clamp=True).alias("prediction"))
    counts = write_and_read(spark, metrics.confusion_counts(preds), output_path(spark, data_dir, "persistence_counts"), order_by=None)
    size = counts.groupBy("model").agg(F.sum("n").alias("test_size"))
    scored = metrics.confusion_arrays(counts).join(size, "model").join(metrics.f1_scores(counts), "model").join(metrics.accuracy(counts), "model")
    return scored.select("test_size", "classes", "confusion_matrix", "f1_macro", "accuracy")
