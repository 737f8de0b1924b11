"""Each deterministic job equals its reference SQL over the whole landed tables.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from voltide.plans import bars, baselines, diagnostics, evaluation, features, market
from voltide.plans import diagnostics_sql as D
from voltide.plans import bars_sql as B
from voltide.plans import baselines_sql as L
from voltide.plans import evaluation_sql as E
from voltide.plans import features_sql as FS

TD = ["ticker", "date"]

CASES = [
    ("read_raw_bars", bars.read_raw_bars_job, B.READ_RAW_BARS_SQL, ["seq"]),
    ("clean_bars", bars.clean_bars_job, B.CLEAN_BARS_SQL, TD),
    ("clean_index_bars", bars.clean_index_bars_job, B.CLEAN_INDEX_BARS_SQL, TD),
    ("quarantine_bars", bars.quarantine_bars_job, B.QUARANTINE_BARS_SQL, ["seq"]),
    ("bar_quality_by_ticker", bars.bar_quality_by_ticker_job, B.BAR_QUALITY_BY_TICKER_SQL, ["ticker"]),
    ("bars_summary", bars.bars_summary_job, B.BARS_SUMMARY_SQL, ["rows"]),
    ("latest_bar_versions", bars.latest_bar_versions_job, B.LATEST_BAR_VERSIONS_SQL, TD),
    ("select_bars", bars.select_bars_job, B.SELECT_BARS_SQL, ["seq"]),
    ("adjust_prices", bars.adjust_prices_job, B.ADJUST_PRICES_SQL, TD),
    ("upsert_bar_corrections", bars.upsert_bar_corrections_job, B.UPSERT_BAR_CORRECTIONS_SQL, TD),
    ("ingest_bars", bars.ingest_bars_job, B.INGEST_BARS_SQL, TD),
    ("missing_sessions", bars.missing_sessions_job, B.MISSING_SESSIONS_SQL, ["ticker", "first_missing"]),
    ("regime_edges_by_ticker_group", features.regime_edges_by_ticker_group_job, FS.REGIME_EDGES_BY_TICKER_GROUP_SQL, ["group"]),
    ("restated_regimes", features.restated_regimes_job, FS.RESTATED_REGIMES_SQL, TD),
    ("realised_vol_by_prediction", evaluation.realised_vol_by_prediction_job, E.REALISED_VOL_BY_PREDICTION_SQL, ["model", "prediction"]),
    ("weekly_bars", bars.weekly_bars_job, B.WEEKLY_BARS_SQL, TD),
    ("land_wide_quotes", bars.land_wide_quotes_job, B.LAND_WIDE_QUOTES_SQL, TD),
    ("wide_quotes_to_clean_bars", bars.wide_quotes_to_clean_bars_job, B.WIDE_QUOTES_TO_CLEAN_BARS_SQL, TD),
    ("land_single_symbol_bars", bars.land_single_symbol_bars_job, B.LAND_SINGLE_SYMBOL_BARS_SQL, ["date"]),
    ("single_symbol_to_clean_bars", bars.single_symbol_to_clean_bars_job, B.SINGLE_SYMBOL_TO_CLEAN_BARS_SQL, ["date"]),
    ("resample_trades_hourly", bars.resample_trades_hourly_job, B.RESAMPLE_TRADES_HOURLY_SQL, TD),
    ("volatility_by_interval", bars.volatility_by_interval_job, B.VOLATILITY_BY_INTERVAL_SQL, ["ticker", "interval"]),
    ("ingest_trade_bars", bars.ingest_trade_bars_job, B.INGEST_TRADE_BARS_SQL, TD),
    ("daily_rv20_from_trades", bars.daily_rv20_from_trades_job, FS.DAILY_RV20_FROM_TRADES_SQL, TD),
    ("intraday_features", bars.intraday_features_job, FS.INTRADAY_FEATURES_SQL, TD),
    ("index_features", market.index_features_job, FS.INDEX_FEATURES_SQL, ["date"]),
    ("market_context", market.market_context_job, FS.MARKET_CONTEXT_SQL, TD),
    ("revised_market_context", market.revised_market_context_job, FS.REVISED_MARKET_CONTEXT_SQL, TD),
    ("index_coverage", market.index_coverage_job, FS.INDEX_COVERAGE_SQL, ["bars"]),
    ("add_features", features.add_features_job, FS.ADD_FEATURES_SQL, TD),
    ("features_as_known", features.features_as_known_job, FS.FEATURES_AS_KNOWN_SQL, TD),
    ("drop_warmup", features.drop_warmup_job, FS.DROP_WARMUP_SQL, TD),
    ("build_features", features.build_features_job, FS.BUILD_FEATURES_SQL, TD),
    ("regime_edges", features.regime_edges_job, FS.REGIME_EDGES_SQL, ["n_labels"]),
    ("add_regimes", features.add_regimes_job, FS.ADD_REGIMES_SQL, TD),
    ("library_regime_edges", features.library_regime_edges_job, FS.LIBRARY_REGIME_EDGES_SQL, ["n_labels"]),
    ("library_labelled_features", features.library_labelled_features_job, FS.LIBRARY_LABELLED_FEATURES_SQL, TD),
    ("regimes_clamped", features.regimes_clamped_job, FS.REGIMES_CLAMPED_SQL, TD),
    ("regime_counts", features.regime_counts_job, FS.REGIME_COUNTS_SQL, ["regime"]),
    ("multi_horizon_labels", features.multi_horizon_labels_job, FS.MULTI_HORIZON_LABELS_SQL, TD),
    ("adjusted_features", features.adjusted_features_job, FS.ADJUSTED_FEATURES_SQL, TD),
    ("latest_feature_rows", features.latest_feature_rows_job, FS.LATEST_FEATURE_ROWS_SQL, ["ticker"]),
    ("incremental_feature_refresh", features.incremental_feature_refresh_job, FS.INCREMENTAL_FEATURE_REFRESH_SQL, TD),
    ("confusion_matrix", evaluation.confusion_matrix_job, E.CONFUSION_MATRIX_SQL, ["model", "actual", "predicted"]),
    ("classification_report", evaluation.classification_report_job, E.CLASSIFICATION_REPORT_SQL, ["model", "label"]),
    ("macro_f1", evaluation.macro_f1_job, E.MACRO_F1_SQL, ["model"]),
    ("binary_auc", evaluation.binary_auc_job, E.BINARY_AUC_SQL, ["model"]),
    ("ovr_auc", evaluation.ovr_auc_job, E.OVR_AUC_SQL, ["model", "class"]),
    ("regime_confusion_by_year", evaluation.regime_confusion_by_year_job, E.REGIME_CONFUSION_BY_YEAR_SQL, ["model", "year", "actual", "predicted"]),
    ("regime_hit_rate_by_vix_level", evaluation.regime_hit_rate_by_vix_level_job, E.REGIME_HIT_RATE_BY_VIX_LEVEL_SQL, ["model", "vix_band"]),
    ("regime_forecast_calibration", evaluation.regime_forecast_calibration_job, E.REGIME_FORECAST_CALIBRATION_SQL, ["model", "class", "bin"]),
    ("split_train_test", baselines.split_train_test_job, L.SPLIT_TRAIN_TEST_SQL, TD),
    ("split_train_val_test", baselines.split_train_val_test_job, L.SPLIT_TRAIN_VAL_TEST_SQL, TD),
    ("split_profile", baselines.split_profile_job, L.SPLIT_PROFILE_SQL, ["split", "regime"]),
    ("model_matrix", baselines.model_matrix_job, L.MODEL_MATRIX_SQL, TD),
    ("standardize_features", baselines.standardize_features_job, L.STANDARDIZE_FEATURES_SQL, TD),
    ("class_weights", baselines.class_weights_job, L.CLASS_WEIGHTS_SQL, ["regime"]),
    ("regime_transitions", diagnostics.regime_transitions_job, D.REGIME_TRANSITIONS_SQL, ["from_regime", "to_regime"]),
    ("feature_drift_by_year", diagnostics.feature_drift_by_year_job, D.FEATURE_DRIFT_BY_YEAR_SQL, ["year", "feature"]),
    ("regime_duration", diagnostics.regime_duration_job, D.REGIME_DURATION_SQL, ["regime"]),
    ("regime_edges_stability", diagnostics.regime_edges_stability_job, D.REGIME_EDGES_STABILITY_SQL, ["train_end_year"]),
]


def at_edge(con):
    """Excuses a neighbouring regime for labels that lie on an inner edge, to within rounding."""
    edges = {}

    def excused(col, got, want):
        label = got.get("fwd_rv_5")
        if col != "regime" or label is None or got["regime"] is None or want["regime"] is None or abs(got["regime"] - want["regime"]) != 1:
            return False
        if not edges:
            edges["all"] = [e for sql in (FS.REGIME_EDGES_SQL, FS.LIBRARY_REGIME_EDGES_SQL) for e in con.sql(sql).fetchone()[0][1:-1]]
        return any(abs(label - e) <= 1e-9 * abs(e) for e in edges["all"])

    return excused


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(request, spark, folder, name, job, sql, keys):
    data = request.getfixturevalue(folder)
    con = duck_for(data)
    assert_same_rows(job(spark, data), con, sql, keys, allow=at_edge(con))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_ovr_auc_within_tolerance(request, spark, folder):
    data = request.getfixturevalue(folder)
    con = duck_for(data)
    exact = {(r[0], r[1]): r[2] for r in con.sql(E.OVR_AUC_SQL).fetchall()}
    got = {(r["model"], r["class"]): r["auc"] for r in evaluation.approx_ovr_auc_job(spark, data).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert (v is None) == (got[k] is None)
        if v is not None:
            assert abs(got[k] - v) <= 1e-3


def test_approx_edges_lie_within_rank_error(spark, sf_dir):
    con = duck_for(sf_dir)
    labels = f"SELECT fwd_rv_5 FROM ({FS.COMPLETE_SQL}) WHERE date <= TIMESTAMP '2021-12-31 00:00:00' AND fwd_rv_5 IS NOT NULL"
    values = sorted(r[0] for r in con.sql(labels).fetchall())
    row = features.approx_regime_edges_job(spark, sf_dir).first()
    edges = row["edges"]
    assert row["n_labels"] == len(values) and len(edges) == 4

    def is_label(e):
        # Spark's and DuckDB's rolling deviations may differ in the last digits.
        return min(abs(v - e) for v in values) <= 1e-12 * abs(e)

    assert is_label(edges[0]) and is_label(edges[-1])
    assert abs(edges[0] - values[0]) <= 1e-12 * values[0] and abs(edges[-1] - values[-1]) <= 1e-12 * values[-1]
    for q, e in zip((1 / 3, 2 / 3), edges[1:3]):
        lo, hi = con.sql(f"SELECT quantile_cont(fwd_rv_5, [{q - 0.001}, {q + 0.001}]) FROM ({labels})").fetchall()[0][0]
        assert is_label(e) and lo * (1 - 1e-12) <= e <= hi * (1 + 1e-12)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_edges_of_every_period_lie_within_rank_error(request, spark, folder):
    data = request.getfixturevalue(folder)
    labels = duck_for(data).sql(f"SELECT year(date), fwd_rv_5 FROM ({FS.COMPLETE_SQL})").fetchall()
    rows = diagnostics.regime_edges_by_period_job(spark, data).collect()
    years = {y for y, _ in labels}
    assert {(r.first_year, r.last_year) for r in rows} == {(a, b) for a in years for b in years if a <= b} and len(rows) == len(years) * (len(years) + 1) // 2
    for r in rows:
        values = sorted(v for y, v in labels if r.first_year <= y <= r.last_year)
        n = len(values)
        assert r.n_labels == n and r.edges == sorted(r.edges)
        assert [r.edges[0], r.edges[3]] == pytest.approx([values[0], values[-1]], rel=1e-12)
        for q, v in zip((1 / 3, 2 / 3), r.edges[1:3]):
            below, upto = bisect_left(values, v * (1 - 1e-12)), bisect_right(values, v * (1 + 1e-12))
            assert below < upto and below <= (q + 0.005) * n and upto >= (q - 0.005) * n


def test_persistence_counts(spark, sf_dir):
    got = baselines.persistence_baseline_job(spark, sf_dir).first()
    want = {(str(a), str(p)): n for a, p, n in duck_for(sf_dir).sql(L.PERSISTENCE_COUNTS_SQL).fetchall()}
    cells = {(a, p): n for a, row in zip(got["classes"], got["confusion_matrix"]) for p, n in zip(got["classes"], row) if n}
    assert cells == want and got["test_size"] == sum(want.values())
    assert got["accuracy"] == pytest.approx(sum(n for (a, p), n in want.items() if a == p) / got["test_size"])


def test_baselines_beat_majority_class(spark, sf_dir):
    out = {r["model"]: r for r in baselines.train_baselines_job(spark, sf_dir).collect()}
    assert set(out) == {"logreg", "rf"}
    for r in out.values():
        matrix = r["confusion_matrix"]
        support = [sum(row) for row in matrix]
        assert sum(support) == r["test_size"]
        k = len(matrix)
        majority = max(range(k), key=lambda i: support[i])
        share = support[majority] / sum(support)
        majority_f1 = (2 * share / (share + 1)) / k
        assert r["f1_macro"] > majority_f1
        assert r["feature_count"] == 13 and r["train_end"] == "2021-12-31" and r["test_start"] == "2022-01-01"
