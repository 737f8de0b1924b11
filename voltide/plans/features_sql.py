"""Reference SQL (DuckDB dialect) for the market-context, feature and regime jobs."""

from __future__ import annotations

from voltide.plans.bars_sql import (
    CLEAN_BARS_SQL, CORRECTED_CLEAN_SQL, INGEST_TRADE_BARS_SQL, RESAMPLE_TRADES_HOURLY_SQL, VALID_SQL, clean_sql, strip_sql, typed_sql,
)

# Labelling cut-off used by the jobs.
TRAIN_END_SQL = "TIMESTAMP '2021-12-31 00:00:00'"


def index_features_sql(clean_index: str) -> str:
    return f"""
WITH s AS (
  SELECT date, close AS vix_close, volume AS vix_volume FROM ({clean_index})
  WHERE ticker IN ('^VIX', 'VIX')
), r AS (
  SELECT *, ln(vix_close) - lag(ln(vix_close)) OVER (ORDER BY date) AS vix_log_return FROM s
)
SELECT date, vix_close, vix_volume, vix_log_return,
  CASE WHEN count(vix_log_return) OVER w10 = 10 THEN stddev_samp(vix_log_return) OVER w10 END AS vix_rv_10,
  CASE WHEN count(vix_log_return) OVER w20 = 20 THEN stddev_samp(vix_log_return) OVER w20 END AS vix_rv_20
FROM r
WINDOW w10 AS (ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


INDEX_FEATURES_SQL = index_features_sql(clean_sql(typed_sql("index_bars")))

MARKET_CONTEXT_SQL = f"""
SELECT c.*, i.vix_close, i.vix_volume, i.vix_log_return, i.vix_rv_10, i.vix_rv_20
FROM ({CLEAN_BARS_SQL}) c LEFT JOIN ({INDEX_FEATURES_SQL}) i ON c.date = i.date
"""

INDEX_COVERAGE_SQL = f"SELECT count(*) AS bars, count(*) FILTER (WHERE vix_close IS NULL) AS missing_index FROM ({MARKET_CONTEXT_SQL})"


def _full(agg: str, x: str, n: int, frame: str) -> str:
    return f"CASE WHEN count({x}) OVER ({frame}) = {n} THEN {agg}({x}) OVER ({frame}) END"


def _trail(n: int) -> str:
    return f"PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"


def _ahead(h: int) -> str:
    return f"PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND {h} FOLLOWING"


def features_sql(source: str, price: str = "close", rv=(10, 20, 60), vol=(10, 20), horizons=(5,)) -> str:
    """Per-ticker features over a bar query; rows with a null ticker are dropped."""
    cols = [f"sqrt(252) * {_full('stddev_samp', 'log_return', n, _trail(n))} AS rv_{n}" for n in rv]
    for n in vol:
        cols.append(f"{_full('avg', 'volume::DOUBLE', n, _trail(n))} AS vol_mean_{n}")
        cols.append(f"{_full('stddev_samp', 'volume::DOUBLE', n, _trail(n))} AS vol_std_{n}")
    cols += [f"sqrt(252) * {_full('stddev_samp', 'log_return', h, _ahead(h))} AS fwd_rv_{h}" for h in horizons]
    return f"""
SELECT *, {', '.join(cols)} FROM (
  SELECT *, ln({price}) - lag(ln({price})) OVER (PARTITION BY ticker ORDER BY date) AS log_return
  FROM ({source}) WHERE ticker IS NOT NULL
)"""


ADD_FEATURES_SQL = features_sql(CLEAN_BARS_SQL)

# Every bar's history is cleaned anew, as it stood 48 hours after the bar's date.
FEATURES_AS_KNOWN_SQL = f"""
WITH landed AS (
  SELECT * REPLACE ({strip_sql()} AS ticker) FROM ({typed_sql("raw_bars")}) WHERE ticker IS NOT NULL
), known AS (
  SELECT b.day, l.* FROM (SELECT DISTINCT ticker, date AS day FROM landed) b JOIN landed l
    ON l.ticker = b.ticker AND l.date <= b.day AND l.landed_at < b.day + INTERVAL 48 HOUR
  QUALIFY row_number() OVER (PARTITION BY b.ticker, b.day, l.date ORDER BY l.seq DESC) = 1
), history AS (
  SELECT day, ticker AS symbol, ticker || ' ' || day AS ticker, date, close, volume FROM known WHERE {VALID_SQL}
  QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY date DESC) <= 61
)
SELECT symbol AS ticker, date, close, volume, log_return, rv_10, rv_20, rv_60, vol_mean_10, vol_std_10, vol_mean_20, vol_std_20
FROM ({features_sql("SELECT * FROM history")}) WHERE date = day
"""

WARM_COLUMNS = ["log_return", "rv_10", "rv_20", "rv_60", "fwd_rv_5", "vol_mean_10", "vol_std_10", "vol_mean_20", "vol_std_20"]
COMPLETE_COLUMNS = ["log_return", "rv_10", "rv_20", "rv_60", "fwd_rv_5", "vix_close", "vix_rv_10", "vix_rv_20"]


def _present(cols) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


DROP_WARMUP_SQL = f"SELECT * FROM ({ADD_FEATURES_SQL}) WHERE {_present(WARM_COLUMNS)}"

COMPLETE_SQL = f"SELECT * FROM ({features_sql(MARKET_CONTEXT_SQL)}) WHERE {_present(COMPLETE_COLUMNS)}"


def edges_sql(rows: str, cutoff: str = TRAIN_END_SQL) -> str:
    return (
        f"SELECT list_sort(list_distinct(quantile_cont(fwd_rv_5, [0, 1/3, 2/3, 1]))) AS edges, count(fwd_rv_5) AS n_labels "
        f"FROM ({rows}) WHERE date <= {cutoff} AND fwd_rv_5 IS NOT NULL"
    )


def regimes_sql(rows: str, edge_rows: str | None = None, clamp: bool = False, cutoff: str = TRAIN_END_SQL) -> str:
    """Rows with ``regime`` from edges fitted on ``edge_rows`` (default: the rows themselves)."""
    inner = "len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < r.fwd_rv_5))"
    if clamp:
        regime = f"CASE WHEN r.fwd_rv_5 IS NOT NULL THEN {inner} END"
    else:
        regime = f"CASE WHEN r.fwd_rv_5 >= e.edges[1] AND r.fwd_rv_5 <= e.edges[len(e.edges)] THEN {inner} END"
    return f"SELECT r.*, ({regime})::INTEGER AS regime FROM ({rows}) r, ({edges_sql(edge_rows or rows, cutoff)}) e"


BUILD_FEATURES_SQL = regimes_sql(COMPLETE_SQL)

REGIME_EDGES_SQL = edges_sql(COMPLETE_SQL)

ADD_REGIMES_SQL = regimes_sql(ADD_FEATURES_SQL)

LIBRARY_REGIME_EDGES_SQL = edges_sql(ADD_FEATURES_SQL)

LIBRARY_LABELLED_FEATURES_SQL = regimes_sql(DROP_WARMUP_SQL)

REGIMES_CLAMPED_SQL = f"SELECT ticker, date, fwd_rv_5, regime FROM ({regimes_sql(COMPLETE_SQL, clamp=True)})"

REGIME_COUNTS_SQL = f"SELECT regime, count(*) AS n FROM ({BUILD_FEATURES_SQL}) GROUP BY regime"

MULTI_HORIZON_LABELS_SQL = (
    f"SELECT ticker, date, fwd_rv_5, fwd_rv_10, fwd_rv_20 FROM ({features_sql(CLEAN_BARS_SQL, rv=(), vol=(), horizons=(5, 10, 20))})"
)

_ADJUSTED = f"""
SELECT date, ticker,
  coalesce(adj_close, close) AS close, volume
FROM ({CLEAN_BARS_SQL})
"""

ADJUSTED_FEATURES_SQL = f"SELECT ticker, date, close, log_return, rv_10, rv_20, rv_60, fwd_rv_5 FROM ({features_sql(_ADJUSTED, vol=())})"

MODEL_FEATURES_SQL = [
    "vix_close", "vix_volume", "vix_log_return", "vix_rv_10", "vix_rv_20",
    "log_return", "rv_10", "rv_20", "rv_60", "vol_mean_10", "vol_std_10", "vol_mean_20", "vol_std_20",
]

LATEST_FEATURE_ROWS_SQL = f"""
SELECT ticker, max(date) AS date,
  arg_max([{', '.join(f'{c}::DOUBLE' for c in MODEL_FEATURES_SQL)}], date) AS features
FROM ({features_sql(MARKET_CONTEXT_SQL)}) WHERE {_present(MODEL_FEATURES_SQL)}
GROUP BY ticker
"""

REFRESH_COLUMNS_SQL = "ticker, date, close, volume, log_return, rv_10, rv_20, rv_60, vol_mean_10, vol_std_10, vol_mean_20, vol_std_20, fwd_rv_5"

INCREMENTAL_FEATURE_REFRESH_SQL = f"SELECT {REFRESH_COLUMNS_SQL} FROM ({features_sql(CORRECTED_CLEAN_SQL)})"

DAILY_RV20_FROM_TRADES_SQL = f"SELECT ticker, date, close, log_return, rv_20 FROM ({features_sql(INGEST_TRADE_BARS_SQL, rv=(20,), vol=(), horizons=())})"

INTRADAY_FEATURES_SQL = (
    "SELECT ticker, date, close, log_return, rv_10, rv_20, rv_60, vol_mean_10, vol_std_10, vol_mean_20, vol_std_20, fwd_rv_5 "
    f"FROM ({features_sql(RESAMPLE_TRADES_HOURLY_SQL)})"
)

STREAM_MARKET_CONTEXT_SQL = f"""
SELECT c.*, i.vix_close, i.vix_volume, i.vix_log_return, i.vix_rv_10, i.vix_rv_20
FROM ({CORRECTED_CLEAN_SQL}) c LEFT JOIN ({INDEX_FEATURES_SQL}) i ON c.date = i.date
"""

REGIME_EDGES_BY_TICKER_GROUP_SQL = f"""
SELECT "group", n_labels, CASE WHEN len(e) >= 3 THEN e END AS edges FROM (
  SELECT g."group", count(*) AS n_labels, list_sort(list_distinct(quantile_cont(fwd_rv_5, [0, 1/3, 2/3, 1]))) AS e
  FROM ({COMPLETE_SQL}) r LEFT JOIN ticker_groups g ON r.ticker = g.ticker WHERE r.date <= {TRAIN_END_SQL} GROUP BY g."group"
)
"""

_CORRECTED_COMPLETE = f"SELECT * FROM ({features_sql(STREAM_MARKET_CONTEXT_SQL)}) WHERE {_present(COMPLETE_COLUMNS)}"

RESTATED_REGIMES_SQL = f"""
SELECT coalesce(a.ticker, b.ticker) AS ticker, coalesce(a.date, b.date) AS date,
  CASE WHEN b.ticker IS NULL THEN 'added' WHEN a.ticker IS NULL THEN 'removed' ELSE 'changed' END AS change,
  b.fwd_rv_5 AS old_fwd_rv_5, b.regime AS old_regime, a.fwd_rv_5 AS new_fwd_rv_5, a.regime AS new_regime
FROM ({BUILD_FEATURES_SQL}) b FULL JOIN ({regimes_sql(_CORRECTED_COMPLETE, COMPLETE_SQL)}) a ON a.ticker = b.ticker AND a.date = b.date
WHERE a.ticker IS NULL OR b.ticker IS NULL OR a.regime IS DISTINCT FROM b.regime
"""

_FIRST_INDEX = clean_sql(f"SELECT * REPLACE (-seq AS seq) FROM ({typed_sql('index_bars')})")

REVISED_MARKET_CONTEXT_SQL = f"""
SELECT c.ticker, c.date, a.vix_close, a.vix_volume, a.vix_log_return, a.vix_rv_10, a.vix_rv_20
FROM ({CLEAN_BARS_SQL}) c LEFT JOIN ({index_features_sql(_FIRST_INDEX)}) b ON c.date = b.date LEFT JOIN ({INDEX_FEATURES_SQL}) a ON c.date = a.date
WHERE {" OR ".join(f"coalesce(abs(a.{c} - b.{c}) > 1e-9 * greatest(abs(a.{c}), abs(b.{c})), (a.{c} IS NULL) <> (b.{c} IS NULL))" for c in ("vix_close", "vix_volume", "vix_log_return", "vix_rv_10", "vix_rv_20"))}
"""
