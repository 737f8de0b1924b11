"""Reference SQL (DuckDB dialect) for the bar jobs, over views named after the landed tables.

These state what each job returns in plain SQL over whole tables; tests compare
the Spark jobs with them.
"""

from __future__ import annotations

# Leading or trailing Unicode white space, in RE2 syntax: \s, vertical tab,
# next-line and every Unicode separator (spaces, line and paragraph separators).
_EDGE = r"[\s\x{0B}\x{85}\p{Z}]"


def strip_sql(col: str = "ticker") -> str:
    return f"regexp_replace({col}, '^{_EDGE}+|{_EDGE}+$', '', 'g')"


def nan_sql(c: str) -> str:
    """NaN test through the value's text, which DuckDB cannot fold away from Parquet statistics."""
    return f"(lower({c}::VARCHAR) LIKE '%nan')"


def _nan_null(c: str) -> str:
    return f"CASE WHEN {nan_sql(c)} THEN NULL ELSE {c} END AS {c}"


def typed_sql(table: str) -> str:
    """A landed bar table with NaN prices as nulls."""
    prices = ", ".join(_nan_null(c) for c in ("open", "high", "low", "close", "adj_close"))
    return f"SELECT seq, date, ticker, {prices}, volume, landed_at FROM {table}"


VALID_SQL = (
    "coalesce("
    + " AND ".join(f"{c} IS NOT NULL AND NOT {nan_sql(c)} AND {c} > 0" for c in ("open", "high", "low", "close"))
    + " AND volume IS NOT NULL AND volume >= 0 AND high >= low, false)"
)


def latest_sql(source: str) -> str:
    """Latest landing per (stripped ticker, date) of a typed bar query."""
    return (
        f"SELECT seq, date, t AS ticker, open, high, low, close, adj_close, volume, landed_at FROM "
        f"(SELECT *, {strip_sql()} AS t FROM ({source})) "
        f"QUALIFY row_number() OVER (PARTITION BY t, date ORDER BY seq DESC) = 1"
    )


def clean_sql(source: str) -> str:
    return f"SELECT date, ticker, open, high, low, close, adj_close, volume FROM ({latest_sql(source)}) WHERE {VALID_SQL}"


READ_RAW_BARS_SQL = typed_sql("raw_bars")

CLEAN_BARS_SQL = clean_sql(typed_sql("raw_bars"))

CLEAN_INDEX_BARS_SQL = clean_sql(typed_sql("index_bars"))

LATEST_BAR_VERSIONS_SQL = latest_sql("SELECT * FROM raw_bars")

QUARANTINE_BARS_SQL = f"""
WITH r AS (
  SELECT *, max(seq) OVER (PARTITION BY {strip_sql()}, date) AS latest FROM ({typed_sql("raw_bars")})
), j AS (
  SELECT seq, date, ticker,
    CASE WHEN seq < latest THEN 'superseded'
         WHEN NOT coalesce(open > 0 AND high > 0 AND low > 0 AND close > 0, false) THEN 'bad_price'
         WHEN NOT coalesce(volume >= 0, false) THEN 'bad_volume'
         WHEN NOT coalesce(high >= low, false) THEN 'high_below_low' END AS reason
  FROM r
)
SELECT * FROM j WHERE reason IS NOT NULL
"""

BAR_QUALITY_BY_TICKER_SQL = f"""
WITH r AS (
  SELECT *, {strip_sql()} AS t, max(seq) OVER (PARTITION BY {strip_sql()}, date) AS latest FROM ({typed_sql("raw_bars")})
), j AS (
  SELECT t, date, seq < latest AS sup, seq = latest AND {VALID_SQL} AS kept FROM r
)
SELECT t AS ticker, count(*) AS raw_rows, count(*) FILTER (WHERE sup) AS superseded,
  count(*) FILTER (WHERE NOT sup AND NOT kept) AS invalid, count(*) FILTER (WHERE kept) AS kept,
  min(date) FILTER (WHERE kept) AS first_date, max(date) FILTER (WHERE kept) AS last_date
FROM j GROUP BY t
"""

BARS_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_BARS_SQL})
SELECT count(*) AS rows, min(date) AS first_date, max(date) AS last_date, count(DISTINCT ticker) AS tickers,
  (SELECT coalesce(list(ticker ORDER BY ticker), []) FROM
     (SELECT DISTINCT ticker FROM c WHERE ticker IS NOT NULL ORDER BY ticker LIMIT 10)) AS first_tickers
FROM c
"""

SELECT_BARS_SQL = f"""
SELECT seq, date, ticker, open, high, low, close, adj_close, volume, landed_at FROM raw_bars
WHERE {strip_sql()} IN ('AAAA', 'AXLE', 'aaaa')
  AND date >= TIMESTAMP '2018-01-01 00:00:00' AND date < TIMESTAMP '2020-01-01 00:00:00'
"""

ADJUST_PRICES_SQL = f"""
SELECT date, ticker,
  CASE WHEN adj_close IS NOT NULL THEN open * (adj_close / close) ELSE open END AS open,
  CASE WHEN adj_close IS NOT NULL THEN high * (adj_close / close) ELSE high END AS high,
  CASE WHEN adj_close IS NOT NULL THEN low * (adj_close / close) ELSE low END AS low,
  coalesce(adj_close, close) AS close, NULL::DOUBLE AS adj_close, volume
FROM ({CLEAN_BARS_SQL})
"""

CORRECTED_CLEAN_SQL = clean_sql(f"{typed_sql('raw_bars')} UNION ALL {typed_sql('bar_corrections')}")

UPSERT_BAR_CORRECTIONS_SQL = CORRECTED_CLEAN_SQL

# The six symbols of the wide vendor download.
WIDE_SYMBOLS = ["alqen", "brvko", "ctwnx", "dlmra", "efkzu", "gpsov"]


def _unpivot() -> str:
    groups = ", ".join(
        f"(open_{s}, high_{s}, low_{s}, close_{s}, adj_close_{s}, volume_{s}) AS {s.upper()}" for s in WIDE_SYMBOLS
    )
    return (
        "SELECT date, ticker, open, high, low, close, adj_close, volume::BIGINT AS volume FROM wide_quotes "
        f"UNPIVOT INCLUDE NULLS ((open, high, low, close, adj_close, volume) FOR ticker IN ({groups}))"
    )


LAND_WIDE_QUOTES_SQL = _unpivot()

_PRICED = " AND ".join(f"{p}::VARCHAR <> 'nan'" for p in ("open", "high", "low", "close"))

INGEST_BARS_SQL = f"""
WITH used AS (
  SELECT *, CASE WHEN adj_close::VARCHAR <> 'nan' AND close <> 0 THEN adj_close / close ELSE 1 END AS factor
  FROM ({LAND_WIDE_QUOTES_SQL})
  WHERE ticker IN ('ALQEN', 'CTWNX', 'DLMRA', 'GPSOV') AND date >= TIMESTAMP '2018-01-01' AND date < TIMESTAMP '2024-01-01' AND {_PRICED}
)
SELECT date_trunc('week', used.date)::TIMESTAMP AS date, ticker, arg_min(open * factor, used.date) AS open, max(high * factor) AS high,
  min(low * factor) AS low, arg_max(close * factor, used.date) AS close, NULL::DOUBLE AS adj_close, sum(volume)::BIGINT AS volume
FROM used GROUP BY date_trunc('week', used.date), ticker
"""

# All pairs of tickers and sessions, less the bars that exist; runs have one difference between session and row number.
MISSING_SESSIONS_SQL = f"""
WITH bars AS (SELECT ticker, date FROM ({CLEAN_BARS_SQL}) WHERE ticker IS NOT NULL),
spans AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM bars GROUP BY ticker),
calendar AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM bars)),
missed AS (
  SELECT s.ticker, c.date, c.i FROM spans s JOIN calendar c ON c.date > s.lo AND c.date < s.hi
  WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = s.ticker AND b.date = c.date)
), runs AS (SELECT *, i - row_number() OVER (PARTITION BY ticker ORDER BY i) AS run FROM missed)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, count(*) AS sessions FROM runs GROUP BY ticker, run
"""

WIDE_QUOTES_TO_CLEAN_BARS_SQL = f"SELECT * FROM ({LAND_WIDE_QUOTES_SQL}) WHERE {VALID_SQL}"

LAND_SINGLE_SYMBOL_BARS_SQL = """
SELECT timezone('America/New_York', Datetime) AS date, 'JNVTW' AS ticker, Open AS open, High AS high, Low AS low,
  Close AS close, NULL::DOUBLE AS adj_close, Volume AS volume
FROM single_symbol_bars
"""

SINGLE_SYMBOL_TO_CLEAN_BARS_SQL = f"SELECT * FROM ({LAND_SINGLE_SYMBOL_BARS_SQL}) WHERE {VALID_SQL}"


def trade_bars_sql(unit: str) -> str:
    return f"""
WITH p AS (
  SELECT DISTINCT trade_id, ts, ticker, price, size FROM trade_prints
  WHERE price IS NOT NULL AND NOT {nan_sql('price')} AND price > 0
)
SELECT date_trunc('{unit}', ts) AS date, ticker, arg_min(price, (ts, trade_id)) AS open, max(price) AS high,
  min(price) AS low, arg_max(price, (ts, trade_id)) AS close, NULL::DOUBLE AS adj_close, sum(size)::BIGINT AS volume
FROM p GROUP BY ALL
"""


RESAMPLE_TRADES_HOURLY_SQL = trade_bars_sql("hour")

INGEST_TRADE_BARS_SQL = trade_bars_sql("day")

WEEKLY_BARS_SQL = f"""
SELECT date_trunc('week', date) AS date, ticker, arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
  arg_max(close, date) AS close, arg_max_null(adj_close, date) AS adj_close, sum(volume)::BIGINT AS volume
FROM ({CLEAN_BARS_SQL}) GROUP BY ALL
"""

VOLATILITY_BY_INTERVAL_SQL = f"""
WITH p AS (
  SELECT DISTINCT trade_id, ts, ticker, price FROM trade_prints WHERE price IS NOT NULL AND NOT {nan_sql('price')} AND price > 0
), lengths(interval, minutes) AS (VALUES ('5m', 5), ('15m', 15), ('1h', 60), ('90m', 90), ('1d', 1440)),
closes AS (
  SELECT ticker, interval, ts::DATE AS day, (hour(ts) * 60 + minute(ts)) // minutes AS bar, arg_max(price, (ts, trade_id)) AS close FROM p, lengths GROUP BY ALL
), steps AS (
  SELECT ticker, interval, day, day > min(day) OVER (PARTITION BY ticker) AS later, ln(close) - lag(ln(close)) OVER (PARTITION BY ticker, interval ORDER BY day, bar) AS step FROM closes
)
SELECT ticker, interval, count(DISTINCT day) FILTER (WHERE later) AS days, count(*) FILTER (WHERE later) AS returns,
  sqrt(252 * sum(step * step) FILTER (WHERE later) / nullif(count(DISTINCT day) FILTER (WHERE later), 0)) AS volatility
FROM steps GROUP BY ticker, interval
"""
