"""Differences between models against plain resampling of sessions, and features over stored bars without a shuffle."""

from __future__ import annotations

import os
import random

import pytest

from tests.conftest import data_root
from voltide.operators.clean import clean_bars
from voltide.operators.features import add_features
from voltide.operators.metrics import compare_models
from voltide.plans.evaluation import compare_models_job, macro_f1_job
from voltide.sources.bars import read_raw_bars
from voltide.sources.sinks import write_series


def f1(rows, classes):
    total = 0
    for c in classes:
        right = sum(n for a, p, n in rows if a == p == c)
        either = sum(n * ((a == c) + (p == c)) for a, p, n in rows)
        total += 2 * right / either if either else 0
    return total / len(classes)


def test_interval_equals_plain_resampling(spark):
    rng = random.Random(2)
    rows = []
    for day in range(40):
        hard = rng.random()
        for i in range(12):
            actual = rng.randrange(3)
            for model, skill in (("a", 0.7), ("b", 0.6)):
                rows.append((model, f"2024-01-{day:02}", actual, actual if rng.random() > hard * (1 - skill) * 2 else rng.randrange(3)))
    rows += [("a", "2024-01-00", None, 1), ("other", "2024-01-00", 0, 1), ("other", "2024-01-00", 1, 1)]
    (got,) = compare_models(spark.createDataFrame(rows, "model string, date string, regime int, prediction int")).collect()
    days = {}
    for model, day, a, p in rows:
        if a is not None:
            days.setdefault(day, {}).setdefault(model, []).append((a, p, 1))
    names, found = [d for d in sorted(days) if "a" in days[d]], []
    for _ in range(1500):
        drawn = rng.choices(names, k=len(names))
        found.append(f1([r for d in drawn for r in days[d]["a"]], range(3)) - f1([r for d in drawn for r in days[d]["b"]], range(3)))
    found.sort()
    assert (got.model_a, got.model_b) == ("a", "b") and got.difference == pytest.approx(got.f1_a - got.f1_b)
    assert found[int(0.01 * 1500)] < got.lower < found[int(0.04 * 1500)] and found[int(0.96 * 1500)] < got.upper < found[int(0.99 * 1500)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_logged_models(spark, name):
    data = os.path.join(data_root(), name)
    scores = {r.model: r.f1_macro for r in macro_f1_job(spark, data).collect()}
    rows = compare_models_job(spark, data).collect()
    assert [(r.model_a, r.model_b) for r in rows] == [("logreg", "rf")]
    for r in rows:
        assert (r.f1_a, r.f1_b) == pytest.approx((scores[r.model_a], scores[r.model_b])) and r.lower <= r.difference <= r.upper
    assert rows == compare_models_job(spark, data).collect()


def test_features_over_stored_bars_need_no_shuffle(spark, sf_dir, tmp_path):
    bars = clean_bars(read_raw_bars(spark, f"{sf_dir}/raw_bars.parquet"))
    found = add_features(write_series(spark, bars, str(tmp_path)))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, found.select("ticker", "date", "rv_60").collect())) == sorted(map(str, add_features(bars).select("ticker", "date", "rv_60").collect()))
