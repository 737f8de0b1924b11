"""Jobs that evaluate logged regime predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators import metrics
from voltide.plans.features import add_features_job
from voltide.sources.sinks import write_json
from voltide.workspace import run_path, table_path


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "regime_predictions"))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted regime counts per model, zero cells included."""
    return metrics.confusion_counts(predictions(spark, data_dir))


def classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and the two averages, per model."""
    return metrics.classification_report(metrics.confusion_counts(predictions(spark, data_dir)))


def macro_f1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro F1 next to support-weighted F1 per model."""
    return metrics.f1_scores(metrics.confusion_counts(predictions(spark, data_dir)))


def binary_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of two-class models."""
    return metrics.binary_auc(predictions(spark, data_dir))


def ovr_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact one-versus-rest AUC per class and its mean, for models with three or more classes."""
    return metrics.ovr_auc(predictions(spark, data_dir))


def approx_ovr_auc_job(spark: SparkSession, data_dir: str, tolerance: float = 1e-3) -> DataFrame:
    """One-versus-rest AUC within ``tolerance`` of the exact value, from one bucketed aggregation."""
    return metrics.ovr_auc(predictions(spark, data_dir), exact=False, tolerance=tolerance)


def regime_confusion_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of logged predictions per model and calendar year, zero cells included."""
    preds = predictions(spark, data_dir)
    by_year = preds.withColumn("model_year", F.struct(F.col("model").alias("model"), F.year("date").alias("year")))
    conf = metrics.confusion_counts(by_year, model="model_year")
    return conf.select("model_year.model", "model_year.year", "actual", "predicted", "n")


# Volatility-index close levels that bound the market bands: calm below 15, normal to 20,
# elevated to 30, turbulent from 30 on.
VIX_BANDS = [(15.0, "calm"), (20.0, "normal"), (30.0, "elevated")]
TOP_BAND = "turbulent"


def vix_band(level):
    band = F.when(level.isNull(), F.lit(None).cast("string"))
    for edge, name in VIX_BANDS:
        band = band.when(level < edge, name)
    return band.otherwise(TOP_BAND)


def regime_hit_rate_by_vix_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of logged predictions per model and market band of the day's volatility-index close.

    Predictions join the index context of their exact date; a date without an
    index row has no band.
    """
    from voltide.operators.market import join_index
    from voltide.plans.market import index_context

    preds = labelled_predictions(spark, data_dir)
    with_index = join_index(preds, index_context(spark, data_dir))
    return with_index.groupBy("model", vix_band(F.col("vix_close")).alias("vix_band")).agg(
        F.count("*").alias("rows"),
        F.avg(F.when(F.col("regime") == F.col("prediction"), 1.0).otherwise(0.0)).alias("accuracy"),
    )


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.labelled(predictions(spark, data_dir)).select("model", "ticker", "date", "regime", "prediction")


def regime_forecast_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether logged class probabilities can be read as probabilities: observed frequency per predicted-probability tenth."""
    return metrics.calibration(predictions(spark, data_dir))


def realised_vol_by_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and predicted regime: logged predictions, those whose five later bars exist, and the mean volatility over these bars."""
    outcomes = add_features_job(spark, data_dir).where(F.col("fwd_rv_5").isNotNull()).select("ticker", "date", "fwd_rv_5")
    logged = predictions(spark, data_dir).select("model", F.col("prediction").cast("int").alias("prediction"), "ticker", "date")
    return logged.join(outcomes, ["ticker", "date"], "left").groupBy("model", "prediction").agg(
        F.count("*").alias("predictions"), F.count("fwd_rv_5").alias("matured"), F.avg("fwd_rv_5").alias("mean_fwd_rv_5"))


def evaluation_record(preds: DataFrame) -> DataFrame:
    """One nested record per model: classes, confusion matrix, F1, accuracy, AUC and the class report."""
    conf = metrics.confusion_counts(preds)
    matrix = metrics.confusion_arrays(conf)
    report = metrics.classification_report(conf)
    entries = report.filter(F.col("label") != "accuracy").groupBy("model").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    "label",
                    F.struct(
                        F.col("precision"), F.col("recall"), F.col("f1").alias("f1_score"), F.col("support")
                    ),
                )
            )
        ).alias("report")
    )
    scores = report.groupBy("model").agg(
        F.max(F.when(F.col("label") == "macro avg", F.col("f1"))).alias("f1_macro"),
        F.max(F.when(F.col("label") == "accuracy", F.col("f1"))).alias("accuracy"),
    )
    auc = metrics.roc_auc(preds).withColumnRenamed("auc", "roc_auc")
    out = matrix.join(scores, "model").join(auc, "model", "left").join(entries, "model")
    return out.select("model", "classes", "confusion_matrix", "f1_macro", "accuracy", "roc_auc", "report")


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one logged model truly beats another in macro F1."""
    return metrics.compare_models(predictions(spark, data_dir))


def prediction_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's evaluation as one nested record, also written as JSON (one object per model)."""
    record = evaluation_record(predictions(spark, data_dir))
    path = run_path(spark, data_dir, "prediction_report")
    write_json(record, path)
    return spark.read.schema(record.schema).json(path)
