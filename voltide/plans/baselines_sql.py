"""Reference SQL (DuckDB dialect) for the splits and model inputs of the baseline."""

from __future__ import annotations

from voltide.plans.features_sql import ADD_FEATURES_SQL, BUILD_FEATURES_SQL, MODEL_FEATURES_SQL, REGIME_EDGES_SQL

_SPLIT = f"""
SELECT *, CASE WHEN date <= TIMESTAMP '2021-12-31 00:00:00' THEN 'train'
               WHEN date >= TIMESTAMP '2022-01-01 00:00:00' THEN 'test' END AS split
FROM ({BUILD_FEATURES_SQL})
"""

SPLIT_TRAIN_TEST_SQL = f"SELECT ticker, date, split FROM ({_SPLIT}) WHERE split IS NOT NULL"

SPLIT_TRAIN_VAL_TEST_SQL = f"""
SELECT ticker, date, CASE WHEN date <= TIMESTAMP '2021-12-31 00:00:00' THEN 'train'
                          WHEN date <= TIMESTAMP '2022-12-31 00:00:00' THEN 'validation' ELSE 'test' END AS split
FROM ({BUILD_FEATURES_SQL})
"""

SPLIT_PROFILE_SQL = f"""
WITH s AS (SELECT split, regime, count(*) AS n FROM ({_SPLIT}) WHERE split IS NOT NULL GROUP BY ALL)
SELECT split, regime, n, sum(n) OVER (PARTITION BY split)::BIGINT AS split_rows FROM s
"""

_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in MODEL_FEATURES_SQL)

MODEL_MATRIX_SQL = f"""
SELECT ticker, date, split, regime, [{', '.join(f'{c}::DOUBLE' for c in MODEL_FEATURES_SQL)}] AS features
FROM ({_SPLIT}) WHERE split IS NOT NULL AND regime IS NOT NULL AND {_PRESENT}
"""

_STATS = ", ".join(
    f"avg(features[{i + 1}]) AS m{i}, coalesce(nullif(stddev_pop(features[{i + 1}]), 0), 1) AS s{i}" for i in range(len(MODEL_FEATURES_SQL))
)

STANDARDIZE_FEATURES_SQL = f"""
WITH m AS ({MODEL_MATRIX_SQL}), st AS (SELECT {_STATS} FROM m WHERE split = 'train')
SELECT ticker, date, split, [{', '.join(f'(features[{i + 1}] - m{i}) / s{i}' for i in range(len(MODEL_FEATURES_SQL)))}] AS scaled
FROM m, st
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT regime, count(*) AS rows FROM ({MODEL_MATRIX_SQL}) WHERE split = 'train' GROUP BY regime)
SELECT regime, rows, sum(rows) OVER () / (count(*) OVER () * rows) AS weight FROM c
"""

# Counts of (actual, predicted) regimes where the last five returns' volatility is the forecast.
PERSISTENCE_COUNTS_SQL = f"""
WITH past AS (SELECT ticker, date, sqrt(252) * stddev_samp(log_return) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS y FROM ({ADD_FEATURES_SQL}))
SELECT m.regime AS actual, len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < p.y)) AS predicted, count(*) AS n
FROM ({MODEL_MATRIX_SQL}) m JOIN past p ON m.ticker = p.ticker AND m.date = p.date, ({REGIME_EDGES_SQL}) e
WHERE m.split = 'test' GROUP BY ALL
"""
