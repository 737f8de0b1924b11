"""Reference SQL (DuckDB dialect) for the evaluation of logged predictions."""

from __future__ import annotations

from voltide.plans.features_sql import ADD_FEATURES_SQL, INDEX_FEATURES_SQL

_LABELLED = "SELECT * FROM regime_predictions WHERE regime IS NOT NULL"

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({_LABELLED}),
cls AS (SELECT DISTINCT model, regime AS c FROM p UNION SELECT DISTINCT model, prediction FROM p),
grid AS (SELECT a.model, a.c AS actual, b.c AS predicted FROM cls a JOIN cls b ON a.model = b.model),
cnt AS (SELECT model, regime AS actual, prediction AS predicted, count(*) AS n FROM p GROUP BY ALL)
SELECT g.model, g.actual, g.predicted, coalesce(cnt.n, 0)::BIGINT AS n
FROM grid g LEFT JOIN cnt ON g.model = cnt.model AND g.actual = cnt.actual AND g.predicted = cnt.predicted
"""

_PER_CLASS = f"""
WITH m AS ({CONFUSION_MATRIX_SQL}),
c AS (
  SELECT model, actual AS class,
    (SELECT sum(n) FROM m m2 WHERE m2.model = m.model AND m2.actual = m.actual AND m2.predicted = m.actual) AS tp,
    (SELECT sum(n) FROM m m2 WHERE m2.model = m.model AND m2.predicted = m.actual) AS pred,
    (SELECT sum(n) FROM m m2 WHERE m2.model = m.model AND m2.actual = m.actual) AS support
  FROM (SELECT DISTINCT model, actual FROM m) m
),
s AS (
  SELECT *, coalesce(tp / nullif(pred, 0), 0) AS precision, coalesce(tp / nullif(support, 0), 0) AS recall FROM c
)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM s
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH s AS ({_PER_CLASS})
SELECT model, class::VARCHAR AS label, precision::DOUBLE AS precision, recall::DOUBLE AS recall, f1::DOUBLE AS f1, support::BIGINT AS support FROM s
UNION ALL
SELECT model, 'accuracy', NULL, NULL, (sum(tp) / sum(support))::DOUBLE, sum(support)::BIGINT FROM s GROUP BY model
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM s GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), sum(support)::BIGINT FROM s GROUP BY model
"""

MACRO_F1_SQL = f"""
WITH s AS ({_PER_CLASS})
SELECT model, avg(f1)::DOUBLE AS f1_macro, (sum(f1 * support) / sum(support))::DOUBLE AS f1_weighted FROM s GROUP BY model
"""


def _auc(scored: str) -> str:
    """Exact AUC per (model, class) from rows (model, class, score, positive)."""
    return f"""
WITH g AS (
  SELECT model, class, score, count(*) FILTER (WHERE positive)::DOUBLE AS pos, count(*) FILTER (WHERE NOT positive)::DOUBLE AS neg
  FROM ({scored}) GROUP BY ALL
), c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, class ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g
)
SELECT model, class::INTEGER AS class,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY model, class
"""


BINARY_AUC_SQL = (
    "SELECT model, auc FROM ("
    + _auc(
        "SELECT model, 1 AS class, probability[2] AS score, regime = 1 AS positive FROM regime_predictions "
        "WHERE regime IS NOT NULL AND len(probability) = 2 AND regime IN (0, 1)"
    )
    + ")"
)

_OVR = _auc(
    "SELECT model, class, score, regime = class AS positive FROM ("
    "SELECT model, regime, unnest(probability) AS score, generate_subscripts(probability, 1) - 1 AS class "
    "FROM regime_predictions WHERE regime IS NOT NULL AND len(probability) >= 3)"
)

OVR_AUC_SQL = f"""
WITH a AS ({_OVR})
SELECT model, class, auc FROM a
UNION ALL
SELECT model, NULL::INTEGER, CASE WHEN count(auc) = count(*) THEN avg(auc) END FROM a GROUP BY model
"""

APPROX_OVR_AUC_SQL = OVR_AUC_SQL

STREAM_CONFUSION_COUNTS_SQL = (
    "SELECT model, regime AS actual, prediction AS predicted, count(*) AS n FROM regime_predictions "
    "WHERE regime IS NOT NULL GROUP BY ALL"
)

REGIME_FORECAST_CALIBRATION_SQL = """
WITH e AS (
  SELECT model, regime, unnest(probability) AS score, generate_subscripts(probability, 1) - 1 AS class
  FROM regime_predictions WHERE regime IS NOT NULL
)
SELECT model, class::INTEGER AS class, least(greatest(floor(score * 10), 0), 9)::INTEGER AS bin, count(*) AS rows,
  avg(score) AS mean_score, avg(CASE WHEN regime = class THEN 1.0 ELSE 0.0 END)::DOUBLE AS observed
FROM e GROUP BY ALL
"""

REGIME_CONFUSION_BY_YEAR_SQL = f"""
WITH p AS (SELECT model, year(date)::INTEGER AS year, regime, prediction FROM regime_predictions WHERE regime IS NOT NULL),
cls AS (SELECT DISTINCT model, year, regime AS c FROM p UNION SELECT DISTINCT model, year, prediction FROM p),
grid AS (SELECT a.model, a.year, a.c AS actual, b.c AS predicted FROM cls a JOIN cls b ON a.model = b.model AND a.year = b.year),
cnt AS (SELECT model, year, regime AS actual, prediction AS predicted, count(*) AS n FROM p GROUP BY ALL)
SELECT g.model, g.year, g.actual, g.predicted, coalesce(cnt.n, 0)::BIGINT AS n
FROM grid g LEFT JOIN cnt ON g.model = cnt.model AND g.year = cnt.year AND g.actual = cnt.actual AND g.predicted = cnt.predicted
"""

REGIME_HIT_RATE_BY_VIX_LEVEL_SQL = f"""
WITH p AS (SELECT p.model, p.regime, p.prediction, i.vix_close
           FROM regime_predictions p LEFT JOIN ({INDEX_FEATURES_SQL}) i ON p.date = i.date WHERE p.regime IS NOT NULL)
SELECT model,
  CASE WHEN vix_close IS NULL THEN NULL WHEN vix_close < 15 THEN 'calm' WHEN vix_close < 20 THEN 'normal'
       WHEN vix_close < 30 THEN 'elevated' ELSE 'turbulent' END AS vix_band,
  count(*) AS rows, avg(CASE WHEN regime = prediction THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM p GROUP BY ALL
"""

REALISED_VOL_BY_PREDICTION_SQL = f"""
SELECT p.model, p.prediction, count(*) AS predictions, count(f.fwd_rv_5) AS matured, avg(f.fwd_rv_5) AS mean_fwd_rv_5
FROM regime_predictions p LEFT JOIN ({ADD_FEATURES_SQL}) f ON f.ticker = p.ticker AND f.date = p.date
GROUP BY p.model, p.prediction
"""
