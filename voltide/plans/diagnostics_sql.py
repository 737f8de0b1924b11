"""Reference SQL (DuckDB dialect) for the diagnostics jobs."""

from __future__ import annotations

from voltide.plans.baselines_sql import MODEL_MATRIX_SQL
from voltide.plans.features_sql import BUILD_FEATURES_SQL, COMPLETE_SQL, MODEL_FEATURES_SQL

REGIME_TRANSITIONS_SQL = f"""
WITH p AS (
  SELECT regime AS from_regime, lead(regime) OVER (PARTITION BY ticker ORDER BY date) AS to_regime FROM ({BUILD_FEATURES_SQL})
), c AS (
  SELECT from_regime, to_regime, count(*) AS n FROM p WHERE from_regime IS NOT NULL AND to_regime IS NOT NULL GROUP BY ALL
)
SELECT from_regime, to_regime, n, n / sum(n) OVER (PARTITION BY from_regime) AS share FROM c
"""

_NAMES = "[" + ", ".join(f"'{f}'" for f in MODEL_FEATURES_SQL) + "]"

FEATURE_DRIFT_BY_YEAR_SQL = f"""
WITH e AS (
  SELECT year(date) AS year, unnest(features) AS value, generate_subscripts(features, 1) AS pos FROM ({MODEL_MATRIX_SQL})
)
SELECT year::INTEGER AS year, {_NAMES}[pos] AS feature, count(value) AS rows, avg(value) AS mean, stddev_pop(value) AS std
FROM e GROUP BY year, pos
"""

REGIME_DURATION_SQL = f"""
WITH m AS (
  SELECT ticker, date, regime,
    CASE WHEN regime IS NULL THEN 0
         WHEN lag(regime) OVER (PARTITION BY ticker ORDER BY date) IS NOT DISTINCT FROM regime THEN 0 ELSE 1 END AS s
  FROM ({BUILD_FEATURES_SQL})
), r AS (
  SELECT *, sum(s) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m
), l AS (
  SELECT ticker, run, regime, count(*) AS length FROM r WHERE regime IS NOT NULL GROUP BY ALL
)
SELECT regime, count(*) AS runs, sum(length)::BIGINT AS bars, avg(length) AS mean_length, max(length) AS max_length FROM l GROUP BY regime
"""

REGIME_EDGES_STABILITY_SQL = f"""
WITH c AS ({COMPLETE_SQL}),
y AS (SELECT range AS year FROM range((SELECT year(min(date)) FROM c), (SELECT year(max(date)) FROM c) + 1)),
e AS (
  SELECT y.year, list_sort(list_distinct(quantile_cont(c.fwd_rv_5, [0, 1/3, 2/3, 1]))) AS edges, count(c.fwd_rv_5) AS n_labels
  FROM y LEFT JOIN c ON c.date <= make_timestamp(y.year, 12, 31, 0, 0, 0) AND c.fwd_rv_5 IS NOT NULL
  GROUP BY y.year
)
SELECT year::INTEGER AS train_end_year, CASE WHEN len(edges) >= 3 THEN edges END AS edges, n_labels FROM e
"""
