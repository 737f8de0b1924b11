"""Written reports read back, and the daily scoring run uses the saved models."""

from __future__ import annotations

import json
import os

import pytest

from voltide.operators import models
from voltide.plans import baselines, evaluation, features
from voltide.workspace import output_path


def _json_lines(folder: str) -> list[dict]:
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                out += [json.loads(line) for line in fh if line.strip()]
    return out


def test_prediction_report_json(spark, sf_dir):
    record = evaluation.prediction_report_job(spark, sf_dir)
    evaluation.prediction_report_job(spark, sf_dir)
    # Each run writes a folder of its own, so the first report is still there.
    (file,) = record.inputFiles()
    objs = _json_lines(os.path.dirname(file.removeprefix("file://")))
    assert sorted(o["model"] for o in objs) == sorted(r["model"] for r in record.collect())
    for o in objs:
        k = len(o["classes"])
        assert len(o["confusion_matrix"]) == k and all(len(row) == k for row in o["confusion_matrix"])
        assert set(o["report"]) == set(o["classes"]) | {"macro avg", "weighted avg"}
        assert o["report"]["macro avg"]["f1_score"] == pytest.approx(o["f1_macro"])


def test_run_report_and_latest_scores(spark, sf_dir):
    summary = {r["model"]: r for r in baselines.train_baselines_job(spark, sf_dir).collect()}
    report = _json_lines(output_path(spark, sf_dir, "run_report"))
    assert len(report) == 1
    doc = report[0]
    assert doc["train_size"] == summary["rf"]["train_size"] and doc["test_size"] == summary["rf"]["test_size"]
    assert doc["feature_count"] == 13 and len(doc["feature_cols"]) == 13 and doc["left_out_rows"] >= 0
    assert set(doc["models"]) == {"logreg", "rf"} and len(doc["models"]["rf"]["top_features"]) == 13

    scores = baselines.score_latest_bars_job(spark, sf_dir).collect()
    latest = features.latest_feature_rows_job(spark, sf_dir)
    assert len(scores) == 2 * latest.count()
    assert len({(r["ticker"], r["model"]) for r in scores}) == len(scores)
    for name in ("logreg", "rf"):
        loaded = models.load_model(baselines.model_dir(spark, sf_dir, name))
        want = {r["ticker"]: r for r in models.predict(loaded, latest, keep=("ticker", "date")).collect()}
        for r in (s for s in scores if s["model"] == name):
            assert r["date"] == want[r["ticker"]]["date"] and r["prediction"] == want[r["ticker"]]["prediction"]
            assert r["probability"] == pytest.approx(want[r["ticker"]]["probability"], abs=1e-12)
            assert sum(r["probability"]) == pytest.approx(1.0, abs=1e-9)
