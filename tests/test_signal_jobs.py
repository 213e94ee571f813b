"""Prediction-log and tuning-log jobs against their reference SQL."""

import os

import pytest

from candlewick.plans import registry, signals, signals_sql
from tests.compare import assert_matches
from tests.conftest import data_root

CASES = [
    (signals.label_scores, signals_sql.NAMED_SCORES_SQL),
    (signals.argmax, signals_sql.FIRST_MAXIMUM_SQL),
    (signals.recommend, signals_sql.RECOMMENDATIONS_SQL),
    (signals.confident_signals, signals_sql.CONFIDENT_SIGNALS_SQL),
    (signals.audit_late_inputs, signals_sql.LATE_INPUTS_SQL),
    (registry.trial_log_summary, signals_sql.TRIAL_LOG_SUMMARY_SQL),
    (registry.best_trial, signals_sql.BEST_TRIAL_SQL),
    (registry.cv_summary, signals_sql.CV_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_job_matches_sql(spark, which, job, sql):
    folder = os.path.join(data_root(), which)
    assert_matches(job(spark, folder), sql, folder)
