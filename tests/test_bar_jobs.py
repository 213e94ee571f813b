"""Bar-store jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from candlewick.plans import bars, bars_sql
from tests.compare import assert_matches

CASES = [
    (bars.quarantine_bad_bars, bars_sql.QUARANTINED_BARS_SQL),
    (bars.scan_bars_csv, bars_sql.SCANNED_BARS_SQL),
    (bars.resample_mean, bars_sql.RESAMPLED_BARS_SQL),
    (bars.drop_incomplete, bars_sql.CLEAN_BARS_SQL),
    (bars.filter_year, bars_sql.BARS_AFTER_YEAR_SQL),
    (bars.clip_range, bars_sql.CLEAN_BARS_SQL),
    (bars.dedupe_bars, bars_sql.DEDUPED_BARS_SQL),
    (bars.series_coverage, bars_sql.SERIES_COVERAGE_SQL),
    (bars.stale_symbols, bars_sql.STALE_SYMBOLS_SQL),
    (bars.market_session, bars_sql.MARKET_SESSION_SQL),
    (bars.tail_bars, bars_sql.TAIL_BARS_SQL),
    (bars.select_universe, bars_sql.UNIVERSE_SQL),
    (bars.align_inner, bars_sql.ALIGNED_INNER_SQL),
    (bars.align_outer_ffill, bars_sql.ALIGNED_OUTER_FILLED_SQL),
    (bars.pivot_panel, bars_sql.PIVOT_PANEL_SQL),
    (bars.forward_fill, bars_sql.FORWARD_FILLED_SQL),
    (bars.calendar_features, bars_sql.CALENDAR_FEATURES_SQL),
    (bars.lag_features, bars_sql.LAGGED_CLOSES_SQL),
    (bars.bar_ratio, bars_sql.BAR_RATIOS_SQL),
    (bars.zscore, bars_sql.ZSCORES_SQL),
    (bars.forward_max_return, bars_sql.FORWARD_MAX_RETURN_SQL),
    (bars.forward_drawdown, bars_sql.FORWARD_DRAWDOWN_SQL),
    (bars.forward_return, bars_sql.FORWARD_RETURN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), sql, folder)
