"""Reference SQL (DuckDB dialect) for the bar-store jobs in :mod:`candlewick.plans.bars`.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns with its default
parameters.  They serve as independent checks of the Spark jobs.
"""

BAR_TIME_REGEX = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"

# Delivered lines typed; the symbol is the file's base name without extension.
SCANNED_CTE = rf"""
scanned AS (
  SELECT regexp_replace(regexp_extract(source, '([^/]*)$', 1), '\.[^.]*$', '') AS symbol,
         try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts, open, high, low, close, volume
  FROM bars
  WHERE regexp_full_match(ts, '{BAR_TIME_REGEX}')
    AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

SCANNED_ARRIVAL_CTE = rf"""
scanned_arrival AS (
  SELECT regexp_replace(regexp_extract(source, '([^/]*)$', 1), '\.[^.]*$', '') AS symbol,
         try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts, open, high, low, close, volume, received_at
  FROM bars
  WHERE regexp_full_match(ts, '{BAR_TIME_REGEX}')
    AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""


def resampled_cte(minutes: int = 30, name: str = "resampled") -> str:
    return f"""
{name} AS (
  SELECT symbol, time_bucket(INTERVAL '{minutes} minutes', ts) AS ts,
         avg(CASE WHEN NOT isnan(open) THEN open END) AS open,
         avg(CASE WHEN NOT isnan(high) THEN high END) AS high,
         avg(CASE WHEN NOT isnan(low) THEN low END) AS low,
         avg(CASE WHEN NOT isnan(close) THEN close END) AS close,
         avg(CASE WHEN NOT isnan(volume) THEN volume END) AS volume
  FROM scanned GROUP BY 1, 2
)"""


def clean_cte(source: str = "resampled", name: str = "clean") -> str:
    return f"""
{name}_flags AS (
  SELECT symbol, bool_or(volume IS NOT NULL) AS has_volume FROM {source} GROUP BY symbol
),
{name} AS (
  SELECT r.symbol, r.ts, r.open, r.high, r.low, r.close, r.volume
  FROM {source} r JOIN {name}_flags f ON r.symbol = f.symbol
  WHERE coalesce(isfinite(r.open), false) AND coalesce(isfinite(r.high), false)
    AND coalesce(isfinite(r.low), false) AND coalesce(isfinite(r.close), false)
    AND (NOT f.has_volume OR coalesce(isfinite(r.volume), false))
)"""


CLEAN_BARS_WITH = "WITH " + SCANNED_CTE + "," + resampled_cte() + "," + clean_cte()

QUARANTINED_BARS_SQL = rf"""
SELECT * FROM (SELECT symbol, source, ts, open, high, low, close, volume, received_at,
  CASE
    WHEN NOT coalesce(regexp_full_match(ts, '{BAR_TIME_REGEX}'), false)
         OR try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
    WHEN NOT (coalesce(isfinite(open), false) AND coalesce(isfinite(high), false)
              AND coalesce(isfinite(low), false) AND coalesce(isfinite(close), false)) THEN 'missing_price'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
    WHEN low > high THEN 'bad_range'
  END AS reason
FROM bars) WHERE reason IS NOT NULL
"""

SCANNED_BARS_SQL = "WITH " + SCANNED_CTE + " SELECT * FROM scanned"

RESAMPLED_BARS_SQL = "WITH " + SCANNED_CTE + "," + resampled_cte() + " SELECT * FROM resampled"

CLEAN_BARS_SQL = CLEAN_BARS_WITH + " SELECT * FROM clean"

BARS_AFTER_YEAR_SQL = CLEAN_BARS_WITH + " SELECT * FROM clean WHERE year(ts) > 2000"

DEDUPED_BARS_SQL = (
    "WITH " + SCANNED_CTE
    + " SELECT symbol, ts, open, high, low, close, volume, count(*) AS copies FROM scanned GROUP BY ALL"
)

SERIES_COVERAGE_SQL = (
    "WITH " + SCANNED_CTE
    + " SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows"
    + " FROM scanned GROUP BY ROLLUP (symbol)"
)


def last_open_sql(m: str) -> str:
    """The market clock's last open moment for a timestamp expression."""
    wd = f"(isodow({m}) - 1)"
    day = f"CAST(CAST({m} AS DATE) AS TIMESTAMP)"
    opens = f"({day} + INTERVAL 9 HOUR + INTERVAL 30 MINUTE)"
    closes = f"({day} + INTERVAL 16 HOUR)"
    back = f"(CASE WHEN {wd} = 5 THEN 1 WHEN {wd} = 6 THEN 2 WHEN {wd} = 0 AND {m} < {opens} THEN 3 ELSE 1 END)"
    return (
        f"(CASE WHEN {wd} < 5 AND {m} >= {opens} AND {m} <= {closes} THEN {m}"
        f" WHEN {wd} < 5 AND {m} >= {opens} THEN {closes}"
        f" ELSE CAST(CAST({m} AS DATE) - {back} AS TIMESTAMP) + INTERVAL 16 HOUR END)"
    )


def is_open_sql(m: str) -> str:
    day = f"CAST(CAST({m} AS DATE) AS TIMESTAMP)"
    return (
        f"((isodow({m}) - 1) < 5 AND {m} >= {day} + INTERVAL 9 HOUR + INTERVAL 30 MINUTE"
        f" AND {m} <= {day} + INTERVAL 16 HOUR)"
    )


STALE_SYMBOLS_SQL = (
    "WITH " + SCANNED_CTE + """,
last AS (SELECT symbol, max(ts) AS last_ts FROM scanned GROUP BY symbol),
m AS (SELECT max(last_ts) AS a FROM last)
SELECT symbol, last_ts,
  (last_ts >= CAST(CAST(a AS DATE) AS TIMESTAMP) + INTERVAL 16 HOUR OR last_ts >= """
    + last_open_sql("a") + """) AS current
FROM last, m"""
)

MARKET_SESSION_SQL = (
    "WITH " + SCANNED_CTE + ", moments AS (SELECT DISTINCT ts FROM scanned)"
    + " SELECT ts, " + is_open_sql("ts") + " AS is_open, " + last_open_sql("ts") + " AS last_open,"
    + " CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 16 HOUR AS close_today FROM moments"
)

TAIL_BARS_SQL = (
    "WITH " + SCANNED_ARRIVAL_CTE + """
SELECT symbol, CAST(pos AS INTEGER) AS pos, ts, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, received_at DESC) AS pos
  FROM scanned_arrival) WHERE pos <= 5"""
)

UNIVERSE_SQL = (
    "WITH " + SCANNED_CTE + """,
needed AS (
  SELECT model_id, unnest(targets) AS symbol, true AS t FROM model_registry
  UNION ALL SELECT model_id, unnest(inputs) AS symbol, false AS t FROM model_registry
),
counts AS (SELECT symbol, count(*) AS n FROM scanned GROUP BY symbol)
SELECT model_id, n.symbol, bool_or(t) AS is_target, coalesce(max(c.n), 0) AS bars
FROM needed n LEFT JOIN counts c ON n.symbol = c.symbol GROUP BY model_id, n.symbol"""
)

ALIGNED_INNER_WITH = CLEAN_BARS_WITH + """,
aligned AS (
  SELECT * FROM clean WHERE symbol IN ('ZYXT', 'NQZI', 'VLTZ') AND ts IN (
    SELECT ts FROM clean WHERE symbol IN ('ZYXT', 'NQZI', 'VLTZ') GROUP BY ts HAVING count(*) = 3)
)"""

ALIGNED_INNER_SQL = ALIGNED_INNER_WITH + " SELECT * FROM aligned"

ALIGNED_OUTER_FILLED_SQL = CLEAN_BARS_WITH + """,
own AS (SELECT * FROM clean WHERE symbol IN ('ZYXT', 'NQZI', 'VLTZ')),
grid AS (SELECT s.symbol, t.ts FROM (SELECT DISTINCT ts FROM own) t,
         (VALUES ('ZYXT'), ('NQZI'), ('VLTZ')) s(symbol))
SELECT g.symbol, g.ts, b.open, b.high, b.low, b.close, b.volume,
       (b.ts IS NULL OR b.ts <> g.ts) AS filled
FROM grid g ASOF LEFT JOIN own b ON g.symbol = b.symbol AND g.ts >= b.ts"""

PIVOT_PANEL_SQL = ALIGNED_INNER_WITH + " SELECT ts, " + ", ".join(
    f"max(CASE WHEN symbol = '{s}' THEN {f} END) AS {s}_{f}"
    for s in ["ZYXT", "NQZI", "VLTZ"] for f in ["open", "high", "low", "close", "volume"]
) + " FROM aligned GROUP BY ts"

FORWARD_FILLED_SQL = "WITH " + SCANNED_CTE + "," + resampled_cte() + " SELECT symbol, ts, " + ", ".join(
    f"last_value(CASE WHEN NOT isnan({f}) THEN {f} END IGNORE NULLS) OVER "
    f"(PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {f}"
    for f in ["open", "high", "low", "close", "volume"]
) + " FROM resampled"

CALENDAR_FEATURES_SQL = CLEAN_BARS_WITH + """
SELECT symbol, ts, CAST(day(ts) AS INTEGER) AS day, CAST(month(ts) AS INTEGER) AS month,
  CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
  CAST((hour(ts) - 9) * 60 + minute(ts) - 30 AS INTEGER) AS minute FROM clean"""

LAGGED_CLOSES_SQL = CLEAN_BARS_WITH + " SELECT symbol, ts, " + ", ".join(
    f"lag(close, {off}) OVER (PARTITION BY symbol ORDER BY ts) AS close_lag_{k}"
    for k, off in [(1, 13), (2, 26), (3, 39), (4, 52), (8, 104)]
) + " FROM clean"

BAR_RATIOS_SQL = CLEAN_BARS_WITH + " SELECT symbol, ts, " + ", ".join(
    f"CASE WHEN lag({f}) OVER w = 0 THEN NULL ELSE {f} / lag({f}) OVER w END AS {f}"
    for f in ["open", "high", "low", "close", "volume"]
) + " FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY ts)"

ZSCORES_SQL = CLEAN_BARS_WITH + """,
stats AS (SELECT symbol, """ + ", ".join(
    f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in ["open", "high", "low", "close", "volume"]
) + """ FROM clean GROUP BY symbol)
SELECT c.symbol, c.ts, """ + ", ".join(
    f"CASE WHEN s_{f} = 0 THEN (CASE WHEN {f} IS NOT NULL THEN 0.0 END) ELSE ({f} - m_{f}) / s_{f} END AS z_{f}"
    for f in ["open", "high", "low", "close", "volume"]
) + " FROM clean c JOIN stats s ON c.symbol = s.symbol"


def forward_extreme_sql(h: int = 48, kind: str = "max") -> str:
    target, ret = ("upper_target", "max_return") if kind == "max" else ("lower_target", "max_drawdown")
    return CLEAN_BARS_WITH + f"""
SELECT symbol, ts, close, {target},
  CASE WHEN close = 0 THEN NULL ELSE ({target} / close - 1) * 100 END AS {ret}
FROM (
  SELECT symbol, ts, close,
    {kind}(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN CURRENT ROW AND {h - 1} FOLLOWING) AS {target},
    count(*) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN CURRENT ROW AND {h - 1} FOLLOWING) AS n
  FROM clean) WHERE n = {h}"""


FORWARD_MAX_RETURN_SQL = forward_extreme_sql(48, "max")
FORWARD_DRAWDOWN_SQL = forward_extreme_sql(48, "min")


def forward_return_cte(h: int = 48, source: str = "clean", name: str = "fwd") -> str:
    return f"""
{name} AS (
  SELECT symbol, ts, close, future_close,
    CASE WHEN close = 0 THEN NULL ELSE future_close / close END AS ratio
  FROM (SELECT symbol, ts, close, lead(close, {h}) OVER (PARTITION BY symbol ORDER BY ts) AS future_close
        FROM {source}) WHERE future_close IS NOT NULL
)"""


FORWARD_RETURN_SQL = CLEAN_BARS_WITH + "," + forward_return_cte() + " SELECT * FROM fwd"
