"""Hand-worked cases for the easy-to-get-wrong semantics, on small rows built here."""

from __future__ import annotations

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltide.operators import clean, metrics
from voltide.operators.features import add_features, drop_warmup
from voltide.operators.market import check_unique_dates, index_features, join_index
from voltide.operators.quantiles import exact_quantiles
from voltide.operators.regimes import assign_regimes, fit_regime_edges
from voltide.operators.splits import split_train_test, split_train_val_test
from voltide.settings import FeatureSettings
from voltide.sources.bars import typed_bars
from voltide.sources.vendor import canonical_bars, long_to_wide, wide_to_long

RAW = "seq bigint, date string, ticker string, open double, high double, low double, close double, volume bigint"
NAN = float("nan")


def raw_frame(spark, rows):
    df = spark.createDataFrame(rows, RAW)
    return typed_bars(df)


def test_cleaning_rules(spark):
    rows = [
        (1, "2024-01-02", " AAA", 10.0, 11.0, 9.0, 10.0, 100),
        (2, "2024-01-02", "AAA\t", 10.0, 12.0, 9.0, 11.0, 200),
        (3, "2024-01-03", "AAA", 10.0, 11.0, 9.0, 10.0, 100),
        (4, "2024-01-03", "AAA", 10.0, 11.0, 9.0, 0.0, 100),
        (5, "2024-01-04", "AAA", NAN, 11.0, 9.0, 10.0, 100),
        (6, "2024-01-05", "AAA", 10.0, 9.0, 11.0, 10.0, 100),
        (7, "2024-01-08", "AAA", 10.0, 10.0, 10.0, 10.0, 0),
        (8, "2024-01-09", "AAA", 10.0, 11.0, 9.0, 10.0, -1),
        (9, "2024-01-10", "AAA", 20.0, 11.0, 9.0, 10.0, 100),
        (10, "2024-01-11", "AAA", 10.0, 11.0, 9.0, 10.0, None),
    ]
    raw = raw_frame(spark, rows)
    out = {(r["ticker"], r["date"].day): r for r in clean.clean_bars(raw).collect()}
    assert sorted(d for _, d in out) == [2, 8, 10]
    assert out[("AAA", 2)]["high"] == 12.0 and out[("AAA", 2)]["volume"] == 200
    reasons = {r["seq"]: r["reason"] for r in clean.quarantine_bars(raw).collect()}
    assert reasons == {1: "superseded", 3: "superseded", 4: "bad_price", 5: "bad_price", 6: "high_below_low", 8: "bad_volume", 10: "bad_volume"}
    again = clean.validate_bars(clean.clean_bars(raw))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.clean_bars(raw).collect()))


def test_unicode_padding_and_null_ticker_group(spark):
    rows = [
        (1, "2024-01-02", "　BBB ", 1.0, 1.0, 1.0, 1.0, 1),
        (2, "2024-01-02", "BBB ", 2.0, 2.0, 2.0, 2.0, 2),
        (3, "2024-01-02", None, 1.0, 1.0, 1.0, 1.0, 1),
        (4, "2024-01-02", None, 3.0, 3.0, 3.0, 3.0, 3),
        (5, "2024-01-02", "b bb", 1.0, 1.0, 1.0, 1.0, 1),
    ]
    out = {r["ticker"]: r["close"] for r in clean.clean_bars(raw_frame(spark, rows)).collect()}
    assert out == {"BBB": 2.0, None: 3.0, "b bb": 1.0}


def test_zone_is_dropped_not_applied(spark):
    df = spark.createDataFrame([(1, "2024-03-01 09:30:00-05:00", "A", 1.0, 1.0, 1.0, 1.0, 1)], RAW)
    assert typed_bars(df).first()["date"] == datetime(2024, 3, 1, 9, 30)


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1, "2024-01-02", "A", 1.0, 1.0, 1.0, 1)], "seq bigint, date string, ticker string, open double, high double, close double, volume bigint")
    with pytest.raises(ValueError, match="low"):
        clean.clean_bars(typed_bars(df))


def _series(spark, closes, volumes=None, ticker="T"):
    volumes = volumes or [100] * len(closes)
    rows = [(datetime.fromordinal(737425 + i), ticker, c, v) for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, "date timestamp_ntz, ticker string, close double, volume bigint")


def test_windows_worked_example(spark):
    closes = [math.exp(x) for x in (0, 1, 4, 11, 26)]
    df = _series(spark, closes, [10, 20, 40, 80, 160])
    s = FeatureSettings(horizon=2, rv_windows=(2,), vol_windows=(2,), annualization=2)
    rows = add_features(df, s).orderBy("date").collect()
    assert [r["log_return"] for r in rows][1:] == pytest.approx([1, 3, 7, 15])
    assert rows[0]["log_return"] is None
    assert [r["rv_2"] for r in rows] == [None, None, pytest.approx(2), pytest.approx(4), pytest.approx(8)]
    assert [r["fwd_rv_2"] for r in rows] == [pytest.approx(2), pytest.approx(4), pytest.approx(8), None, None]
    assert [r["vol_mean_2"] for r in rows] == [None, 15, 30, 60, 120]
    assert rows[1]["vol_std_2"] == pytest.approx(7.071068, rel=1e-6)
    kept = drop_warmup(add_features(df, s), s).collect()
    assert [r["date"] for r in kept] == [rows[2]["date"]]


@pytest.mark.parametrize("bars,left", [(65, 0), (66, 1)])
def test_default_warmup(spark, bars, left):
    closes = [100 * math.exp(0.01 * ((i * 7919) % 13 - 6)) for i in range(bars)]
    assert drop_warmup(add_features(_series(spark, closes))).count() == left


def test_tickers_do_not_affect_each_other(spark):
    a = _series(spark, [float(x) for x in range(1, 90)], ticker="A")
    b = _series(spark, [float((x * 37) % 11 + 1) for x in range(1, 90)], ticker="B")
    alone = sorted(map(tuple, add_features(a).collect()))
    mixed = sorted(map(tuple, add_features(a.unionByName(b)).filter("ticker = 'A'").collect()))
    assert alone == mixed


def test_index_join(spark):
    idx = spark.createDataFrame(
        [(datetime(2024, 1, d), c, 0) for d, c in ((1, 10.0), (2, 20.0), (3, 40.0))], "date timestamp_ntz, vix_close double, vix_volume bigint"
    )
    assets = spark.createDataFrame([(datetime(2024, 1, d), "A") for d in (1, 3, 4)], "date timestamp_ntz, ticker string")
    out = {r["date"].day: r for r in join_index(assets, index_features(idx)).collect()}
    assert out[1]["vix_close"] == 10 and out[1]["vix_log_return"] is None
    assert out[3]["vix_log_return"] == pytest.approx(math.log(2))
    assert out[4]["vix_close"] is None
    dup = idx.unionByName(idx.limit(1))
    with pytest.raises(ValueError):
        check_unique_dates(dup)


def _labels(spark, values, day=1):
    rows = [(datetime(2020, 1, day), float(v) if v is not None else None) for v in values]
    return spark.createDataFrame(rows, "date timestamp_ntz, fwd_rv_5 double")


def test_regime_edges_and_bins(spark):
    edges, n = fit_regime_edges(_labels(spark, range(1, 8)), "fwd_rv_5", "2020-12-31")
    assert edges == [1, 3, 5, 7] and n == 7
    probe = _labels(spark, [0.5, 1, 3, 3.5, 5, 7, 7.5, None])
    got = [r["regime"] for r in assign_regimes(probe, "fwd_rv_5", edges).collect()]
    assert got == [None, 0, 0, 1, 1, 2, None, None]
    clamped = [r["regime"] for r in assign_regimes(probe, "fwd_rv_5", edges, clamp=True).collect()]
    assert clamped == [0, 0, 0, 1, 1, 2, 2, None]
    two, _ = fit_regime_edges(_labels(spark, [1, 1, 1, 1, 2, 3, 4]), "fwd_rv_5", "2020-12-31")
    assert two == [1, 2, 4]
    with pytest.raises(ValueError):
        fit_regime_edges(_labels(spark, [2, 2, 2]), "fwd_rv_5", "2020-12-31")
    with pytest.raises(ValueError):
        fit_regime_edges(_labels(spark, [None]), "fwd_rv_5", "2020-12-31")


def test_later_labels_do_not_move_edges(spark):
    train = _labels(spark, range(1, 50))
    later = _labels(spark, [1000, -5], day=20).withColumn("date", F.lit(datetime(2021, 6, 1)))
    a, _ = fit_regime_edges(train, "fwd_rv_5", "2020-12-31")
    b, _ = fit_regime_edges(train.unionByName(later), "fwd_rv_5", "2020-12-31")
    assert a == b


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    values = [round(rng.gauss(0, 1), 2) for _ in range(5000)] + [0.0] * 300
    df = spark.createDataFrame([(v,) for v in values], "y double")
    qs = [0, 0.1, 1 / 3, 0.5, 2 / 3, 0.999, 1]
    n, got = exact_quantiles(df, "y", qs)
    assert n == len(values)
    assert got == pytest.approx(list(np.quantile(values, qs)), rel=1e-12, abs=1e-12)


def _days(spark, days):
    return spark.createDataFrame([(datetime(2024, 1, d),) for d in days], "date timestamp_ntz")


def test_splits(spark):
    df = _days(spark, [1, 2, 5, 6])

    def by_split(out):
        res = {}
        for r in out.collect():
            res.setdefault(r["split"], []).append(r["date"].day)
        return {k: sorted(v) for k, v in res.items()}

    assert by_split(split_train_val_test(df, "2024-01-02", "2024-01-05")) == {"train": [1, 2], "validation": [5], "test": [6]}
    assert by_split(split_train_val_test(df, "2024-01-02")) == {"train": [1, 2], "test": [5, 6]}
    assert by_split(split_train_test(df, "2024-01-02", "2024-01-06")) == {"train": [1, 2], "test": [6]}
    with pytest.raises(ValueError, match="2 rows"):
        split_train_test(df, "2024-01-05", "2024-01-02")
    assert by_split(split_train_test(df, "2024-01-04", "2024-01-03")) == {"train": [1, 2], "test": [5, 6]}
    with pytest.raises(ValueError):
        split_train_val_test(df, "2024-01-05", "2024-01-02")
    intraday = spark.createDataFrame([(datetime(2024, 1, 2, 15, 0),)], "date timestamp_ntz")
    assert by_split(split_train_val_test(intraday, "2024-01-02")) == {"test": [2]}


def _expand(spark, matrix, model="m"):
    rows = []
    for a, line in enumerate(matrix):
        for p, n in enumerate(line):
            rows += [(model, a, p)] * n
    return spark.createDataFrame(rows, "model string, regime int, prediction int")


@pytest.mark.parametrize(
    "matrix,macro,acc",
    [
        ([[542, 124, 27], [319, 170, 56], [87, 134, 92]], 0.4623522465673835, 0.5183752417794971),
        ([[494, 166, 33], [265, 228, 52], [70, 163, 80]], 0.465888999210224, 0.5170857511283043),
    ],
)
def test_published_reports(spark, matrix, macro, acc):
    conf = metrics.confusion_counts(_expand(spark, matrix))
    f1 = metrics.f1_scores(conf).first()
    assert f1["f1_macro"] == pytest.approx(macro, abs=1e-12)
    report = {r["label"]: r for r in metrics.classification_report(conf).collect()}
    assert report["accuracy"]["f1"] == pytest.approx(acc, abs=1e-12)
    assert report["accuracy"]["precision"] is None
    assert report["macro avg"]["support"] == sum(map(sum, matrix))


def test_confusion_grid_has_zero_cells(spark):
    preds = spark.createDataFrame([("m", 0, 0), ("m", 0, 2), ("m", None, 1)], "model string, regime int, prediction int")
    cells = {(r["actual"], r["predicted"]): r["n"] for r in metrics.confusion_counts(preds).collect()}
    assert len(cells) == 4 and cells[(2, 0)] == 0 and cells[(0, 2)] == 1


def _scored(spark, labels, scores):
    return spark.createDataFrame([("m", 1, float(s), bool(y)) for y, s in zip(labels, scores)], "model string, class int, score double, positive boolean")


def test_auc_cases(spark):
    assert metrics.exact_auc(_scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8])).first()["auc"] == pytest.approx(0.875)
    assert metrics.exact_auc(_scored(spark, [0, 1, 0, 1], [0.3] * 4)).first()["auc"] == pytest.approx(0.5)
    assert metrics.exact_auc(_scored(spark, [1, 1], [0.2, 0.3])).first()["auc"] is None
    assert metrics.exact_auc(_scored(spark, [0, 0, 1, 1], [-0.1, -0.4, -0.4, -0.8])).first()["auc"] == pytest.approx(0.125)


def test_auc_matches_pairwise_count(spark):
    rng = random.Random(3)
    labels = [rng.random() < 0.3 for _ in range(600)]
    scores = [round(rng.random() * 0.5 + (0.3 if y else 0), 3) for y in labels]
    pos = [s for y, s in zip(labels, scores) if y]
    neg = [s for y, s in zip(labels, scores) if not y]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    df = _scored(spark, labels, scores)
    assert metrics.exact_auc(df, ranges=16).first()["auc"] == pytest.approx(brute, abs=1e-12)
    assert metrics.approx_auc(df, buckets=64).first()["auc"] == pytest.approx(brute, abs=1e-3)


def test_auc_of_confident_models(spark):
    """Most scores lie within a hair of 0 or 1, for two models at once."""
    rng = random.Random(4)
    rows = [(m, 1, (1 - 1e-9 * rng.randrange(50)) if rng.random() < 0.5 else 1e-9 * rng.randrange(50), rng.random() < 0.5) for m in ("a", "b") for _ in range(400)]
    got = {r["model"]: r["auc"] for r in metrics.exact_auc(spark.createDataFrame(rows, "model string, class int, score double, positive boolean"), ranges=7).collect()}
    for m in ("a", "b"):
        pos, neg = ([s for k, _, s, y in rows if k == m and y == side] for side in (True, False))
        assert got[m] == pytest.approx(sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg)), abs=1e-12)


def test_ingest_wide_and_flat(spark):
    wide = spark.createDataFrame(
        [(datetime(2024, 1, 2), 1.0, 2.0, 1.0, 1.5, 10, 5.0, 6.0, 4.0, 5.5, 20), (datetime(2024, 1, 3), None, None, None, None, None, 5.0, 6.0, 4.0, 5.5, 30)],
        "date timestamp_ntz, open_aa double, high_aa double, low_aa double, close_aa double, volume_aa bigint, "
        "open_bb double, high_bb double, low_bb double, close_bb double, volume_bb bigint",
    )
    long = wide_to_long(wide)
    assert long.count() == 4
    assert long.filter("adj_close is not null").count() == 0
    assert sorted(r["ticker"] for r in long.select("ticker").distinct().collect()) == ["AA", "BB"]
    back = long_to_wide(long, ["AA", "BB"]).select(*wide.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, wide.collect()), key=str)
    flat = spark.createDataFrame([(datetime(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 7)], "Date timestamp_ntz, Open double, High double, Low double, Close double, Volume bigint")
    tagged = canonical_bars(flat, "ZZ").first()
    assert tagged["ticker"] == "ZZ" and tagged["adj_close"] is None
    empty = wide_to_long(wide.limit(0))
    assert empty.count() == 0 and empty.columns == ["date", "ticker", "open", "high", "low", "close", "adj_close", "volume"]


@pytest.mark.parametrize("block", [60, 97, 1000])
def test_blocked_features_equal_whole_series(spark, block):
    rng = random.Random(11)
    parts = []
    for t, n in (("A", 400), ("B", 61), ("C", 3)):
        closes = [100.0]
        for _ in range(n - 1):
            closes.append(closes[-1] * math.exp(rng.gauss(0, 0.02)))
        parts.append(_series(spark, closes, [rng.randint(0, 1000) for _ in range(n)], ticker=t))
    df = parts[0].unionByName(parts[1]).unionByName(parts[2])
    whole = sorted(map(tuple, add_features(df).collect()), key=lambda r: (r[1], r[0]))
    blocked = sorted(map(tuple, add_features(df, block_rows=block).collect()), key=lambda r: (r[1], r[0]))
    assert len(whole) == len(blocked)
    for a, b in zip(whole, blocked):
        assert a[:4] == b[:4]
        for x, y in zip(a[4:], b[4:]):
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-12)


def test_resample_bars_to_weeks(spark):
    rows = [(datetime(2024, 1, d), "A", float(d), float(d) + 1, float(d) - 1, float(d) + 0.5, None, d * 10) for d in (2, 3, 4, 5, 8)]
    bars = spark.createDataFrame(rows, "date timestamp_ntz, ticker string, open double, high double, low double, close double, adj_close double, volume bigint")
    from voltide.operators.resample import resample_bars

    out = {r["date"].day: r for r in resample_bars(bars, "week").collect()}
    assert sorted(out) == [1, 8]
    week = out[1]
    assert (week["open"], week["high"], week["low"], week["close"], week["volume"]) == (2.0, 6.0, 1.0, 5.5, 140)


def test_select_features_by_prefix(spark):
    from voltide.operators.models import select_features
    from voltide.settings import MODEL_FEATURES

    cols = ["date", "ticker", "open", "volume", *MODEL_FEATURES[:5], "log_return", *MODEL_FEATURES[6:], "fwd_rv_5", "regime"]
    df = spark.createDataFrame([], ", ".join(f"`{c}` double" for c in cols))
    assert select_features(df) == MODEL_FEATURES


def test_ingest_wide_selects_and_adjusts(spark, tmp_path):
    from voltide.sources.ingest import ingest_bars

    wide = spark.createDataFrame(
        [(datetime(2024, 1, 2), 10.0, 12.0, 9.0, 11.0, 5.5, 100), (datetime(2024, 1, 9), 10.0, 12.0, 9.0, 11.0, None, 100)],
        "date timestamp_ntz, open_aa double, high_aa double, low_aa double, close_aa double, adj_close_aa double, volume_aa bigint",
    )
    path = str(tmp_path / "wide")
    wide.write.parquet(path)
    out = ingest_bars(spark, path, ["AA"], "2024-01-01", "2024-01-05", layout="wide", auto_adjust=True).collect()
    assert len(out) == 1 and out[0]["close"] == 5.5 and out[0]["open"] == pytest.approx(5.0) and out[0]["adj_close"] is None


def test_regime_runs_break_on_missing_regime(spark):
    from voltide.plans.diagnostics import regime_duration, regime_runs

    regimes = [0, 0, 1, None, 1, 1, 2, 0, 0, 0]
    rows = [("T", datetime(2024, 1, i + 1), r) for i, r in enumerate(regimes)] + [("U", datetime(2024, 1, 1), 0)]
    df = spark.createDataFrame(rows, "ticker string, date timestamp_ntz, regime int")
    runs = sorted((r["ticker"], r["regime"], r["length"]) for r in regime_runs(df).collect())
    assert runs == [("T", 0, 2), ("T", 0, 3), ("T", 1, 1), ("T", 1, 2), ("T", 2, 1), ("U", 0, 1)]
    summary = {r["regime"]: (r["runs"], r["bars"], r["max_length"]) for r in regime_duration(df).collect()}
    assert summary == {0: (3, 6, 3), 1: (2, 3, 2), 2: (1, 1, 1)}


def test_select_bars_keeps_rows_unchanged(spark):
    from voltide.sources.bars import select_bars

    rows = [
        (1, "2018-03-01", " AAAA", NAN, 2.0, 1.0, 1.5, 10),
        (2, "2018-03-01", "AAAA", 1.0, 2.0, 1.0, 1.5, 10),
        (3, "2020-01-01", "AAAA", 1.0, 2.0, 1.0, 1.5, 10),
        (4, "2018-03-01", "aaaa ", 1.0, 2.0, 1.0, 1.5, 10),
        (5, "2018-03-01", "AAAB", 1.0, 2.0, 1.0, 1.5, 10),
        (6, "2018-03-01", None, 1.0, 2.0, 1.0, 1.5, 10),
    ]
    df = typed_bars(spark.createDataFrame(rows, RAW), nan_as_null=False)
    out = {r["seq"]: r for r in select_bars(df, ["AAAA", "aaaa"], "2018-01-01", "2020-01-01").collect()}
    assert sorted(out) == [1, 2, 4]
    assert out[1]["ticker"] == " AAAA" and math.isnan(out[1]["open"])
