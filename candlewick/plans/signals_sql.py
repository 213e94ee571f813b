"""Reference SQL (DuckDB dialect) for the prediction-log jobs in :mod:`candlewick.plans.signals`."""

from candlewick.plans.bars_sql import SCANNED_ARRIVAL_CTE, clean_cte

PREDICTION_ROWS_WITH = """
WITH layout AS (
  SELECT model_id, foresight, CASE WHEN sell_threshold IS NULL THEN 1 ELSE 2 END AS sides,
         n_target_tickers * (CASE WHEN sell_threshold IS NULL THEN 1 ELSE 2 END) + 1 AS n_scores,
         list_sort(targets) AS st
  FROM model_registry
),
preds AS (SELECT DISTINCT ON (pred_id) * FROM prediction_log WHERE scores IS NOT NULL),
prow AS (
  SELECT p.pred_id, p.model_id, p.ts, p.scores, l.sides, l.n_scores, l.st, l.foresight
  FROM preds p JOIN layout l ON p.model_id = l.model_id WHERE len(p.scores) = l.n_scores
),
named AS (
  SELECT pred_id, model_id, ts, scores, sides, n_scores, st, i - 1 AS pos
  FROM (SELECT *, unnest(generate_series(1, len(scores))) AS i FROM prow)
)"""

NAMED_SCORES_SQL = PREDICTION_ROWS_WITH + """
SELECT pred_id, CAST(pos AS INTEGER) AS pos, model_id, ts,
  CASE WHEN pos = n_scores - 1 THEN NULL ELSE st[CAST(floor(pos / sides) AS INTEGER) + 1] END AS symbol,
  CASE WHEN pos = n_scores - 1 THEN 'none' WHEN sides = 2 AND pos % 2 = 1 THEN 'short' ELSE 'long' END AS side,
  scores[pos + 1] AS score
FROM named"""

FIRST_MAXIMUM_SQL = """
WITH preds AS (SELECT DISTINCT ON (pred_id) * FROM prediction_log WHERE scores IS NOT NULL AND len(scores) > 0)
SELECT pred_id, CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS pos,
  scores[list_position(scores, list_max(scores))] AS max_score
FROM preds"""

_TOP = """,
top AS (
  SELECT pred_id, model_id, ts, scores, sides, n_scores, st,
    list_max(scores) AS mx, list_position(scores, list_max(scores)) - 1 AS p
  FROM prow
),
top_named AS (
  SELECT *, CASE WHEN p = n_scores - 1 THEN NULL ELSE st[CAST(floor(p / sides) AS INTEGER) + 1] END AS psym,
    CASE WHEN p = n_scores - 1 THEN 'none' WHEN sides = 2 AND p % 2 = 1 THEN 'short' ELSE 'long' END AS pside
  FROM top
)"""

RECOMMENDATIONS_SQL = PREDICTION_ROWS_WITH + _TOP + """
SELECT pred_id, model_id, ts,
  CASE WHEN scores[-1] = mx THEN NULL ELSE psym END AS symbol,
  CASE WHEN scores[-1] = mx THEN 'none' ELSE pside END AS side,
  mx AS score
FROM top_named"""

CONFIDENT_SIGNALS_SQL = PREDICTION_ROWS_WITH + _TOP + """
SELECT pred_id, model_id, ts,
  CASE WHEN mx > 0.99::DOUBLE THEN psym END AS symbol,
  CASE WHEN mx > 0.99::DOUBLE THEN pside ELSE 'none' END AS side
FROM top_named"""

_TRIALS = "WITH t AS (SELECT DISTINCT ON (study_id, logged_at) * FROM trial_log)"

TRIAL_LOG_SUMMARY_SQL = _TRIALS + """
SELECT study_id, count(DISTINCT trial) AS trials, count(*) AS runs, avg(seconds) AS mean_seconds,
  min(CASE WHEN NOT isnan(loss) THEN loss END) AS best_loss
FROM t GROUP BY study_id"""

BEST_TRIAL_SQL = _TRIALS + """,
per_fold AS (
  SELECT study_id, trial, fold, min(CASE WHEN NOT isnan(loss) THEN loss END) AS fl FROM t GROUP BY ALL
),
per_trial AS (
  SELECT study_id, trial, CASE WHEN bool_or(fold IS NOT NULL) THEN avg(fl) ELSE min(fl) END AS loss
  FROM per_fold GROUP BY study_id, trial
),
first AS (SELECT study_id, trial, arg_min(params, logged_at) AS params, min(logged_at) AS f FROM t GROUP BY ALL)
SELECT study_id, trial, loss, params FROM (
  SELECT p.study_id, p.trial, p.loss, f.params,
    row_number() OVER (PARTITION BY p.study_id ORDER BY p.loss, f.f, p.trial) AS r
  FROM per_trial p JOIN first f ON p.study_id = f.study_id AND p.trial = f.trial WHERE p.loss IS NOT NULL)
WHERE r = 1"""

CV_SUMMARY_SQL = _TRIALS + """,
per_fold AS (
  SELECT study_id, trial, fold, min(CASE WHEN NOT isnan(loss) THEN loss END) AS fl, max(accuracy) AS fa
  FROM t WHERE fold IS NOT NULL GROUP BY ALL
)
SELECT study_id, trial, count(fl) AS folds, avg(fl) AS mean_loss, avg(fa) AS mean_accuracy
FROM per_fold GROUP BY study_id, trial"""

# A series is named by its symbol and interval.
LATE_INPUTS_SQL = "WITH " + SCANNED_ARRIVAL_CTE + """,
minutes(width, m) AS (VALUES ('5T', 5), ('15T', 15), ('30T', 30), ('1H', 60), ('3H', 180), ('1D', 1440)),
inputs AS (SELECT model_id, hindsight, hindsight_interval AS width, unnest(list_distinct(inputs)) AS code FROM model_registry),
delivered AS (
  SELECT s.symbol || '/' || width AS symbol, time_bucket(to_minutes(m), ts) AS ts, open, high, low, close, volume, received_at
  FROM scanned_arrival s JOIN (SELECT DISTINCT code, width FROM inputs) i ON s.symbol = i.code JOIN minutes USING (width)
),
resampled AS (
  SELECT symbol, ts, """ + ", ".join(
    f"avg(CASE WHEN NOT isnan({f}) THEN {f} END) AS {f}" for f in ["open", "high", "low", "close", "volume"]
) + " FROM delivered GROUP BY symbol, ts)," + clean_cte() + """,
numbered AS (SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM clean),
asked AS (
  SELECT pred_id, p.model_id, p.ts, logged_at, code, hindsight, code || '/' || width AS symbol
  FROM (SELECT DISTINCT pred_id, model_id, ts, logged_at FROM prediction_log) p JOIN inputs USING (model_id)
),
windows AS (SELECT a.*, b.n AS last FROM asked a ASOF LEFT JOIN numbered b ON a.symbol = b.symbol AND a.ts >= b.ts),
late AS (
  SELECT pred_id, code, count(*) AS late_rows, count(DISTINCT n) AS late_bars
  FROM windows w JOIN (SELECT symbol, n, received_at FROM delivered JOIN numbered USING (symbol, ts)) d
    ON w.symbol = d.symbol AND n <= last AND n > last - hindsight AND received_at > logged_at
  GROUP BY ALL
)
SELECT pred_id, model_id, code AS symbol, least(coalesce(last, 0), hindsight) AS bars,
  coalesce(late_bars, 0) AS late_bars, coalesce(late_rows, 0) AS late_rows
FROM windows LEFT JOIN late USING (pred_id, code)"""
