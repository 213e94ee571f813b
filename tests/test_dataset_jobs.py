"""Labelling and example jobs against their reference SQL."""

import pytest

from candlewick.plans import datasets, datasets_sql
from tests.compare import assert_matches

CASES = [
    (datasets.threshold_labels, datasets_sql.LABELS_SQL),
    (datasets.label_counts, datasets_sql.LABEL_COUNTS_SQL),
    (datasets.one_hot, datasets_sql.ONE_HOT_LABELS_SQL),
    (datasets.class_weights, datasets_sql.CLASS_WEIGHTS_SQL),
    (datasets.drop_consecutive_signals, datasets_sql.FIRST_OF_RUN_SIGNALS_SQL),
    (datasets.multi_target_labels, datasets_sql.MULTI_TARGET_LABELS_SQL),
    (datasets.parameter_sweep, datasets_sql.PARAMETER_SWEEP_SQL),
    (datasets.sequence_windows, datasets_sql.SEQUENCE_WINDOWS_SQL),
    (datasets.chrono_split, datasets_sql.CHRONO_SPLIT_SQL),
    (datasets.assign_folds, datasets_sql.FOLDS_SQL),
    (datasets.latest_window, datasets_sql.LATEST_WINDOW_SQL),
    (datasets.signal_windows_only, datasets_sql.SIGNAL_WINDOWS_SQL),
    (datasets.stack_symbol_features, datasets_sql.STACKED_FEATURES_SQL),
    (datasets.regression_mse, datasets_sql.REGRESSION_MSE_SQL),
    (datasets.rank_input_symbols, datasets_sql.INPUT_RANKING_SQL),
    (datasets.assemble_examples, datasets_sql.ASSEMBLED_EXAMPLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), sql, folder)
