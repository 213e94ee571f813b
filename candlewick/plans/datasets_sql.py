"""Reference SQL (DuckDB dialect) for the labelling and example jobs in :mod:`candlewick.plans.datasets`."""

from candlewick.plans.bars_sql import CLEAN_BARS_WITH, forward_extreme_sql, forward_return_cte

FIELDS = ["open", "high", "low", "close", "volume"]


def labelled_cte(h: int = 48, buy: float = 0.02, sell: float | None = 0.02, name: str = "labelled") -> str:
    short = (
        f"WHEN ratio < 1.0::DOUBLE - {sell}::DOUBLE THEN 'short' " if sell is not None else ""
    )
    return forward_return_cte(h, "clean", f"{name}_fwd") + f""",
{name} AS (
  SELECT symbol, ts, ratio,
    CASE WHEN ratio > 1.0::DOUBLE + {buy}::DOUBLE THEN 'long' {short}ELSE 'none' END AS label
  FROM {name}_fwd WHERE ratio IS NOT NULL
)"""


LABELLED_WITH = CLEAN_BARS_WITH + "," + labelled_cte()

LONG_ONLY_LABELS_SQL = CLEAN_BARS_WITH + "," + labelled_cte(sell=None) + " SELECT * FROM labelled"

LABEL_COUNTS_SQL = LABELLED_WITH + """
SELECT symbol, count(*) AS examples, count_if(label = 'long') AS longs, count_if(label = 'short') AS shorts,
  count_if(label = 'long') + count_if(label = 'short') AS signals
FROM labelled GROUP BY symbol"""

ONE_HOT_LABELS_SQL = LABELLED_WITH + """,
cats AS (SELECT list(label ORDER BY label) AS c FROM (SELECT DISTINCT label FROM labelled))
SELECT symbol, ts, label, list_transform(c, lambda x: CASE WHEN x = label THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS one_hot
FROM labelled, cats"""

CLASS_WEIGHTS_SQL = LABELLED_WITH + """,
per AS (SELECT symbol, label, count(*) AS examples FROM labelled GROUP BY symbol, label)
SELECT symbol, label, examples,
  (sum(examples) OVER (PARTITION BY symbol))::DOUBLE / (count(*) OVER (PARTITION BY symbol) * examples) AS weight
FROM per"""

FIRST_OF_RUN_SIGNALS_SQL = CLEAN_BARS_WITH + "," + labelled_cte(sell=None) + """
SELECT symbol, ts, label FROM (
  SELECT symbol, ts, label, lag(label) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM labelled)
WHERE NOT (label = 'long' AND coalesce(prev = 'long', false))"""

MULTI_TARGET_LABELS_SQL = CLEAN_BARS_WITH + """,
aligned AS (
  SELECT * FROM clean WHERE symbol IN ('NQZI', 'ZYXT') AND ts IN (
    SELECT ts FROM clean WHERE symbol IN ('NQZI', 'ZYXT') GROUP BY ts HAVING count(*) = 2)
),
wide AS (
  SELECT ts, max(CASE WHEN symbol = 'NQZI' THEN close END) AS n, max(CASE WHEN symbol = 'ZYXT' THEN close END) AS z
  FROM aligned GROUP BY ts
),
fut AS (
  SELECT ts, lead(ts, 48) OVER w AS ahead,
    CASE WHEN n = 0 THEN NULL ELSE lead(n, 48) OVER w / n END AS rn,
    CASE WHEN z = 0 THEN NULL ELSE lead(z, 48) OVER w / z END AS rz
  FROM wide WINDOW w AS (ORDER BY ts)
),
flags AS (
  SELECT ts,
    CAST(coalesce(rn > 1.0::DOUBLE + 0.02::DOUBLE, false) AS INTEGER) AS NQZI_long,
    CAST(coalesce(rn < 1.0::DOUBLE - 0.02::DOUBLE, false) AS INTEGER) AS NQZI_short,
    CAST(coalesce(rz > 1.0::DOUBLE + 0.02::DOUBLE, false) AS INTEGER) AS ZYXT_long,
    CAST(coalesce(rz < 1.0::DOUBLE - 0.02::DOUBLE, false) AS INTEGER) AS ZYXT_short
  FROM fut WHERE ahead IS NOT NULL
)
SELECT *, CAST(greatest(NQZI_long, NQZI_short, ZYXT_long, ZYXT_short) = 0 AS INTEGER) AS none FROM flags"""

PARAMETER_SWEEP_SQL = CLEAN_BARS_WITH + """,
grid AS (SELECT h, b FROM (VALUES (12), (24), (48)) hs(h), (VALUES (0.005::DOUBLE), (0.01::DOUBLE), (0.02::DOUBLE)) bs(b)),
leads AS (
  SELECT symbol, close,
    lead(close, 12) OVER w AS f12, lead(close, 24) OVER w AS f24, lead(close, 48) OVER w AS f48
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
per AS (
  SELECT symbol, h, b, CASE h WHEN 12 THEN f12 WHEN 24 THEN f24 ELSE f48 END AS f, close FROM leads, grid
)
SELECT symbol, CAST(h AS INTEGER) AS foresight, b AS buy_threshold,
  count_if(f IS NOT NULL) AS examples,
  count_if(f IS NOT NULL AND close <> 0 AND f / close > 1.0::DOUBLE + b) AS longs,
  CASE WHEN count_if(f IS NOT NULL) > 0 THEN count_if(f IS NOT NULL AND close <> 0 AND f / close > 1.0::DOUBLE + b)::DOUBLE / count_if(f IS NOT NULL) END AS long_rate
FROM per GROUP BY symbol, h, b"""


def windows_sql(n: int = 8, step: int = 1) -> str:
    return CLEAN_BARS_WITH + f"""
SELECT symbol, ts, start_ts, closes, x FROM (
  SELECT symbol, ts,
    row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn,
    row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) - 1 AS d,
    first_value(ts) OVER f AS start_ts,
    list(close) OVER f AS closes,
    list([open, high, low, close, volume]) OVER f AS x
  FROM clean WINDOW f AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW))
WHERE rn >= {n} AND d % {step} = 0"""


SEQUENCE_WINDOWS_SQL = windows_sql(8, 1)


def split_cte(source: str, name: str = "split_rows") -> str:
    return f"""
{name} AS (
  SELECT *, CASE
      WHEN d < floor(n * 0.1::DOUBLE) THEN 'test'
      WHEN d < floor(n * (0.2::DOUBLE + 0.1::DOUBLE)) THEN 'validation'
      ELSE 'training' END AS split
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) - 1 AS d,
               count(*) OVER (PARTITION BY symbol) AS n FROM {source})
)"""


CHRONO_SPLIT_SQL = CLEAN_BARS_WITH + "," + split_cte("clean") + " SELECT symbol, ts, split FROM split_rows"

FOLDS_SQL = CLEAN_BARS_WITH + """
SELECT symbol, ts, CAST(ntile(5) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS INTEGER) AS fold FROM clean"""

ZSCORED_CTE = """
stats AS (SELECT symbol, """ + ", ".join(
    f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in FIELDS
) + """ FROM clean GROUP BY symbol),
zs AS (SELECT c.symbol, c.ts, """ + ", ".join(
    f"CASE WHEN s_{f} = 0 THEN (CASE WHEN {f} IS NOT NULL THEN 0.0 END) ELSE ({f} - m_{f}) / s_{f} END AS z_{f}"
    for f in FIELDS
) + " FROM clean c JOIN stats s ON c.symbol = s.symbol)"

LATEST_WINDOW_SQL = CLEAN_BARS_WITH + "," + ZSCORED_CTE + """
SELECT symbol, max(ts) AS ts, list([z_open, z_high, z_low, z_close, z_volume] ORDER BY ts) AS x FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS r FROM zs) WHERE r <= 8
GROUP BY symbol HAVING count(*) = 8"""

SIGNAL_WINDOWS_SQL = CLEAN_BARS_WITH + "," + labelled_cte() + """,
win AS (SELECT symbol, ts FROM (
  SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn FROM clean) WHERE rn >= 8)
SELECT w.symbol, w.ts, l.label FROM win w JOIN labelled l ON w.symbol = l.symbol AND w.ts = l.ts
WHERE l.label IN ('long', 'short')"""

STACKED_FEATURES_SQL = CLEAN_BARS_WITH + "," + labelled_cte() + """,
kept AS (SELECT c.*, l.label FROM clean c JOIN labelled l ON c.symbol = l.symbol AND c.ts = l.ts),
kstats AS (SELECT symbol, """ + ", ".join(
    f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in FIELDS
) + """ FROM kept GROUP BY symbol)
SELECT k.symbol, k.ts, """ + ", ".join(
    f"CASE WHEN s_{f} = 0 THEN (CASE WHEN {f} IS NOT NULL THEN 0.0 END) ELSE ({f} - m_{f}) / s_{f} END AS z_{f}"
    for f in FIELDS
) + """, CAST(label = 'long' AS INTEGER) AS long, CAST(label = 'short' AS INTEGER) AS short,
  CAST(label = 'none' AS INTEGER) AS none
FROM kept k JOIN kstats s ON k.symbol = s.symbol"""

_FMR_TAIL = forward_extreme_sql(48, "max").split(CLEAN_BARS_WITH, 1)[1]

REGRESSION_MSE_SQL = CLEAN_BARS_WITH + ", fmr AS (" + _FMR_TAIL + ")," + split_cte("fmr") + """
SELECT symbol, split, count(*) AS rows, avg(power(max_return - prediction, 2)) AS mse FROM (
  SELECT symbol, split, max_return, lag(max_return) OVER (PARTITION BY symbol ORDER BY ts) AS prediction
  FROM split_rows) WHERE prediction IS NOT NULL GROUP BY symbol, split"""

ASSEMBLED_EXAMPLES_SQL = CLEAN_BARS_WITH + ", fmr AS (" + _FMR_TAIL + """),
own AS (SELECT c.*, f.max_return FROM clean c JOIN fmr f ON c.symbol = f.symbol AND c.ts = f.ts WHERE c.symbol = 'ZYXT'),
""" + split_cte("own") + """,
tstats AS (SELECT symbol, """ + ", ".join(
    f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in FIELDS
) + """ FROM split_rows WHERE split = 'training' GROUP BY symbol),
feat AS (
  SELECT r.symbol, r.ts, r.split, r.close, r.max_return,
    list_concat(
      [""" + ", ".join(
    f"CASE WHEN s_{f} = 0 THEN (CASE WHEN {f} IS NOT NULL THEN 0.0 END) ELSE ({f} - m_{f}) / s_{f} END"
    for f in ["open", "high", "low", "close"]
) + """],
      CASE WHEN m_volume IS NOT NULL THEN [CASE WHEN s_volume = 0 THEN 0.0 ELSE (volume - m_volume) / s_volume END] ELSE []::DOUBLE[] END,
      [day(r.ts)::DOUBLE, month(r.ts)::DOUBLE, (isodow(r.ts) - 1)::DOUBLE, ((hour(r.ts) - 9) * 60 + minute(r.ts) - 30)::DOUBLE]
    ) AS f
  FROM split_rows r JOIN tstats s ON r.symbol = s.symbol
)
SELECT symbol, ts, split, x, y, price FROM (
  SELECT symbol, ts, split, max_return AS y, close AS price,
    row_number() OVER (PARTITION BY symbol, split ORDER BY ts) AS rn,
    row_number() OVER (PARTITION BY symbol, split ORDER BY ts DESC) - 1 AS d,
    list(f) OVER (PARTITION BY symbol, split ORDER BY ts ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS x
  FROM feat)
WHERE rn >= 8 AND d % (CASE WHEN split = 'training' THEN 4 ELSE 1 END) = 0"""

LABELS_SQL = CLEAN_BARS_WITH + "," + labelled_cte(sell=None) + " SELECT * FROM labelled"

INPUT_RANKING_SQL = CLEAN_BARS_WITH + "," + labelled_cte(sell=None) + "," + split_cte("clean") + """,
known AS (SELECT symbol, ts FROM (
  SELECT symbol, ts, split, lead(split, 48) OVER (PARTITION BY symbol ORDER BY ts) AS ahead FROM split_rows)
  WHERE split = 'training' AND ahead = 'training'),
t AS (SELECT symbol, ts, (label = 'long')::INTEGER AS is_long FROM labelled SEMI JOIN known USING (symbol, ts)),
c AS (SELECT symbol, ts, (close / earlier > 1.02::DOUBLE)::INTEGER AS rose FROM (
  SELECT symbol, ts, close, lag(close, 48) OVER (PARTITION BY symbol ORDER BY ts) AS earlier FROM clean) WHERE earlier <> 0),
found AS (
  SELECT t.symbol AS target, c.symbol AS candidate, count(*) AS n, sum(is_long) AS l, sum(rose) AS r,
    sum(is_long * rose) AS b FROM t JOIN c USING (ts) GROUP BY ALL),
symbols AS (SELECT DISTINCT symbol FROM clean),
pairs AS (
  SELECT x.symbol AS target, y.symbol AS candidate, coalesce(n, 0) AS n, coalesce(l, 0)::BIGINT AS l,
    coalesce(r, 0)::BIGINT AS r, coalesce(b, 0)::BIGINT AS b
  FROM symbols x CROSS JOIN symbols y LEFT JOIN found f ON f.target = x.symbol AND f.candidate = y.symbol),
measured AS (
  SELECT *, CASE WHEN l * (n - l) > 0 AND r * (n - r) > 0
    THEN round((n * b - l * r) / (sqrt(l * (n - l)::DOUBLE) * sqrt(r * (n - r)::DOUBLE)), 6) END AS correlation FROM pairs)
SELECT target, candidate, n AS rows, l AS longs, r AS rises, b AS both, correlation,
  row_number() OVER (PARTITION BY target ORDER BY abs(correlation) DESC NULLS LAST, candidate) AS rank
FROM measured"""
