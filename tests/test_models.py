"""Baseline models on small planted data: quality, probabilities, reloads, the logistic optimum, scaling and weights."""

from __future__ import annotations

import os
import random
import tempfile
import threading
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltide.operators import metrics, models
from voltide.plans import baselines
from voltide.settings import MODEL_FEATURES

WIDTH = 4
NAMES = ["a", "b", "c", "d"]


def planted(spark, n=600, seed=5):
    """Invented rows whose class follows the first feature, with noise in the others."""
    rng = random.Random(seed)
    rows = []
    start = datetime(2020, 1, 1)
    for i in range(n):
        k = i % 3
        x = [k + rng.gauss(0, 0.3), rng.gauss(0, 1), rng.gauss(5, 2), 7.0]
        split = "train" if i < n * 2 // 3 else "test"
        rows.append(("T", start + timedelta(days=i), split, k, x))
    return spark.createDataFrame(rows, "ticker string, date timestamp_ntz, split string, regime int, features array<double>")


@pytest.fixture(scope="module")
def fitted(spark):
    m = planted(spark)
    return m, models.fit_logistic(m, WIDTH), models.fit_forest(m, WIDTH, trees=20, depth=4)


def test_planted_signal_is_learned(spark, fitted):
    m, lr, rf = fitted
    for model in (lr, rf):
        preds = models.predict(model, m.filter("split = 'test'")).withColumn("model", F.lit("x"))
        f1 = metrics.f1_scores(metrics.confusion_counts(preds)).first()["f1_macro"]
        assert f1 > 0.9


def test_probabilities_and_reload(spark, fitted):
    m, lr, rf = fitted
    test = m.filter("split = 'test'")
    for model in (lr, rf):
        rows = models.predict(model, test).orderBy("date").collect()
        for r in rows:
            assert sum(r["probability"]) == pytest.approx(1.0, abs=1e-9)
            assert min(r["probability"]) >= 0
            assert r["prediction"] == int(np.argmax(r["probability"]))
        path = tempfile.mkdtemp(prefix="model-") + "/m"
        models.save_model(model, path)
        again = models.predict(models.load_model(path), test).orderBy("date").collect()
        assert [(r["prediction"], r["probability"]) for r in again] == [(r["prediction"], r["probability"]) for r in rows]


def test_logistic_is_the_regularised_optimum(spark, fitted):
    m, lr, _ = fitted
    stats = models.scaling_stats(m, WIDTH)
    train = m.filter("split = 'train'").collect()
    x = np.array([[(r["features"][i] - stats[i][0]) / stats[i][1] for i in range(WIDTH)] for r in train])
    y = np.array([r["regime"] for r in train])
    terms = {(r["regime"], r["term"]): r["value"] for r in models.logistic_terms(spark, lr, NAMES).collect()}
    w = np.array([[terms[(k, f)] for f in NAMES] for k in range(3)])
    b = np.array([terms[(k, "intercept")] for k in range(3)])
    assert abs(b.sum()) < 1e-9
    z = x @ w.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    onehot = np.eye(3)[y]
    grad_w = w + (p - onehot).T @ x
    grad_b = (p - onehot).sum(axis=0)
    assert np.abs(grad_w).max() < 1e-3 * len(y) ** 0.5
    assert np.abs(grad_b).max() < 1e-3 * len(y) ** 0.5
    assert np.abs(w[:, 3]).max() < 1e-9


def test_scaling_and_class_weights(spark):
    rows = [("T", datetime(2020, 1, 1), "train", 0, [1.0, 7.0]), ("T", datetime(2020, 1, 2), "train", 0, [3.0, 7.0]),
            ("T", datetime(2020, 1, 3), "train", 0, [2.0, 7.0]), ("T", datetime(2020, 1, 4), "train", 1, [2.0, 7.0]),
            ("T", datetime(2020, 1, 5), "test", 1, [5.0, 9.0])]
    m = spark.createDataFrame(rows, "ticker string, date timestamp_ntz, split string, regime int, features array<double>")
    stats = models.scaling_stats(m, 2)
    assert stats[0][0] == pytest.approx(2.0) and stats[1] == (7.0, 1.0)
    scaled = {r["date"].day: r["scaled"] for r in models.scaled_features(m, stats).collect()}
    sd = np.std([1, 3, 2, 2])
    assert scaled[1][0] == pytest.approx(-1 / sd) and scaled[5] == [pytest.approx(3 / sd), pytest.approx(2.0)]
    weights = {r["regime"]: r["weight"] for r in models.class_weights(m).collect()}
    assert weights == {0: pytest.approx(2 / 3), 1: pytest.approx(2.0)}


def test_importances_rank_and_sum(spark, fitted):
    _, _, rf = fitted
    imp = models.forest_importances(spark, rf, NAMES).collect()
    assert [r["rank"] for r in imp] == [1, 2, 3, 4]
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert {r["feature"]: r["importance"] for r in imp}["d"] == 0.0
    assert imp[0]["feature"] == "a"


def test_tuning_and_feature_sets(spark, monkeypatch):
    """The choice of settings and the layout of scores, with small forests."""
    monkeypatch.setattr(models, "fit_forest", partial(models.fit_forest, trees=5))
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = baselines.tune_baselines_job(spark, data).collect()
    assert len(rows) == 6
    for name in ("logreg", "rf"):
        mine = sorted((r for r in rows if r["model"] == name), key=lambda r: (-r["validation_f1"], r["setting"]))
        assert [r["chosen"] for r in mine] == [True, False, False]
        assert [r["test_f1"] is not None for r in mine] == [True, False, False]
    sets = baselines.baselines_by_feature_set_job(spark, data).collect()
    assert sorted((r["feature_set"], r["model"], len(r["feature_cols"])) for r in sets) == [
        ("bars", "logreg", 8), ("bars", "rf", 8), ("bars_and_index", "logreg", 13), ("bars_and_index", "rf", 13)]
    assert len({(r["train_size"], r["test_size"]) for r in sets}) == 1
    assert all(0 < r["f1_macro"] <= 1 and 0 < r["roc_auc"] <= 1 for r in sets)


def test_refit_promotes_the_better_version(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(models, "fit_forest", partial(models.fit_forest, trees=5))
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    baselines.train_baselines_job(spark, data)
    before = {n: models.load_model(baselines.model_dir(spark, data, n)).uid for n in baselines.MODEL_NAMES}
    rows = baselines.refit_baselines(spark, data, str(tmp_path)).collect()
    assert {(r["model"], r["version"]) for r in rows} == {(m, v) for m in ("logreg", "rf") for v in ("saved", "refitted")} and len(rows) == 4
    assert len({r["test_size"] for r in rows}) == 1
    for name in baselines.MODEL_NAMES:
        saved, refitted = (next(r for r in rows if (r["model"], r["version"]) == (name, v)) for v in ("saved", "refitted"))
        assert refitted["train_size"] > saved["train_size"]
        assert refitted["promoted"] == (refitted["f1_macro"] > saved["f1_macro"]) != saved["promoted"]
        promoted = models.load_model(f"{tmp_path}/{name}")
        assert (promoted.uid == before[name]) == saved["promoted"]
        assert models.load_model(baselines.model_dir(spark, data, name)).uid == before[name]


def test_feature_sets_are_fitted_at_the_same_time(spark, monkeypatch):
    rows = [(split, [float(i) for i in range(len(MODEL_FEATURES))]) for split in ("train", "train", "test")]
    matrix = spark.createDataFrame(rows, "split string, features array<double>")
    both = threading.Barrier(2, timeout=10)

    def fit(part, width):
        both.wait()
        return width

    monkeypatch.setattr(baselines, "model_matrix", lambda spark, data_dir: matrix)
    monkeypatch.setattr(baselines, "fit_both", fit)
    monkeypatch.setattr(baselines, "evaluate_period", lambda fitted, part: part.select(
        F.lit("rf").alias("model"), *[F.size("features").cast("double").alias(c) for c in ("f1_macro", "accuracy", "roc_auc")]))
    found = {r.feature_set: r for r in baselines.baselines_by_feature_set_job(spark, "unused").collect()}
    assert {k: (len(r.feature_cols), r.accuracy, r.train_size, r.test_size) for k, r in found.items()} == {"bars_and_index": (13, 13.0, 2, 1), "bars": (8, 8.0, 2, 1)}
