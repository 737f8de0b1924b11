"""Keyed tables: batches only add, stops at any step are harmless, and features near a correction equal a rebuild."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from voltide.operators import corrections
from voltide.operators.corrections import BAR_KEYS, batch_folders, merge_keyed, read_keyed
from voltide.operators.features import add_features
from voltide.plans import bars
from voltide.plans.features import REFRESH_COLUMNS, incremental_feature_refresh_job, refresh_features

SCHEMA = "k int, v int, deleted boolean"


def files(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_many_batches_equal_a_plain_dictionary(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corrections, "FAN_IN", 3)
    target, rng, want = str(tmp_path / "t"), random.Random(7), {}
    for batch in range(11):
        keys = [None, *range(12)]
        rows = [(k, batch, rng.random() < 0.3) for k in rng.sample(keys, 4)]
        want |= {k: None if gone else v for k, v, gone in rows}
        before = files(target)
        out = merge_keyed(spark, target, spark.createDataFrame(rows, SCHEMA).coalesce(1), ["k"])
        assert before <= files(target)
        assert {r.k: r.v for r in out.collect()} == {k: v for k, v in want.items() if v is not None}
    assert [f[:2] for f in batch_folders(spark, target)] == [(0, 8), (9, 9), (10, 10)]


def test_merge_stopped_at_any_write_resumes(spark, tmp_path, monkeypatch):
    batches = [spark.createDataFrame([(i % 3, i, i == 2)], SCHEMA).coalesce(1) for i in range(4)]
    monkeypatch.setattr(corrections, "FAN_IN", 2)
    whole = str(tmp_path / "whole")
    for i, rows in enumerate(batches):
        want = sorted(map(tuple, merge_keyed(spark, whole, rows, ["k"], i).collect()))
    real = corrections._write
    for stop in range(7):
        target, writes = str(tmp_path / f"stopped-{stop}"), iter(range(100))

        def write(rows, folder, first, last):
            real(rows, folder, first, last)
            if next(writes) == stop:
                # The stop leaves files behind that were never marked as complete.
                path = next(p for b, e, p in batch_folders(spark, folder, first, last) if (b, e) == (first, last))
                os.remove(f"{path.removeprefix('file:')}/_SUCCESS")
                raise RuntimeError("stopped")

        monkeypatch.setattr(corrections, "_write", write)
        for i, rows in enumerate(batches):
            try:
                out = merge_keyed(spark, target, rows, ["k"], i)
            except RuntimeError:
                out = merge_keyed(spark, target, rows, ["k"], i)
        monkeypatch.setattr(corrections, "_write", real)
        assert sorted(map(tuple, out.collect())) == want


def test_results_of_two_runs_stay_readable(spark, odd_dir):
    for job in (bars.upsert_bar_corrections_job, incremental_feature_refresh_job):
        first = job(spark, odd_dir)
        n = first.count()
        assert job(spark, odd_dir).count() == n == len(first.collect())


@pytest.mark.parametrize("change", ["revise", "remove", "add", "add before all", "several"])
def test_features_near_a_correction_equal_a_rebuild(spark, tmp_path, change):
    rng = random.Random(3)
    rows = [(datetime(2020, 1, 1) + timedelta(days=2 * i), t, rng.uniform(5, 9), rng.randrange(99)) for t in ("A", "B") for i in range(400)]
    days = {
        "revise": [400], "remove": [400], "add": [401], "add before all": [-3], "several": [0, 2, 3, 40, 402, 404, 798],
    }[change]
    named = [datetime(2020, 1, 1) + timedelta(days=d) for d in days]
    after = [r for r in rows if r[1] != "A" or r[0] not in named]
    after += [(d, "A", 7.7, 5) for i, d in enumerate(named) if change != "remove" and i % 3 < 2]
    schema = "date timestamp_ntz, ticker string, close double, volume bigint"
    old, new = spark.createDataFrame(rows, schema), spark.createDataFrame(after, schema)
    target = str(tmp_path / "features")
    merge_keyed(spark, target, add_features(old).select(*REFRESH_COLUMNS, F.lit(False).alias("deleted")), BAR_KEYS)
    changed = spark.createDataFrame([("A", d) for d in named], "ticker string, date timestamp_ntz")
    got = refresh_features(spark, target, new, changed)
    added = spark.read.parquet(batch_folders(spark, target)[-1][2])
    assert 0 < added.count() < 80 * len(days) and {r.ticker for r in added.select("ticker").distinct().collect()} == {"A"}
    want = {(r.ticker, r.date): r for r in add_features(new).select(*REFRESH_COLUMNS).collect()}
    rows_now = read_keyed(spark, target, BAR_KEYS).collect()
    assert len(rows_now) == len(want) == got.count()
    for r in rows_now:
        assert [x is None for x in r] == [x is None for x in want[r.ticker, r.date]]
        assert [x for x in r[4:] if x is not None] == pytest.approx([x for x in want[r.ticker, r.date][4:] if x is not None], rel=1e-9)
