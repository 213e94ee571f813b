"""Score ranking and bulk experiments against plain counting."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from candlewick.models.experiments import compare_experiments, run_experiments
from candlewick.operators.ranking import score_counts, separation


def area(scored: list[tuple[float, int]]) -> float | None:
    """How often a positive outscores another row, by looking at every pair."""
    longs, others = ([score for score, long in scored if long == want] for want in (1, 0))
    if not longs or not others:
        return None
    return sum((a > b) + (a == b) / 2 for a in longs for b in others) / len(longs) / len(others)


def test_separation_equals_all_pairs(spark):
    """Made-up scores with ties, some outside of 0 to 1, and a group without positives."""
    rng = random.Random(3)
    rows = [(f"m{i % 3}", rng.choice([-2.0, 0.1, 0.1001, 0.5, 0.9, 1.0, 7.5, rng.random()]), int(i % 3 < 2 and rng.random() < 0.3)) for i in range(600)]
    counts = score_counts(spark.createDataFrame(rows, "model string, score double, long int"), ["model"], "score", F.col("long") == 1)
    found = {row.model: row.auc for row in separation(counts, ["model"]).collect()}
    for model in ("m0", "m1", "m2"):
        assert found[model] == pytest.approx(area([(score, long) for own, score, long in rows if own == model]))
    assert found["m2"] is None


def test_experiments_equal_counting(spark, tmp_path):
    """Two made-up symbols and one that is too short for any example."""
    rng, start, rows = random.Random(5), dt.datetime(2024, 1, 1), []
    for symbol, size in (("AAA", 160), ("BBB", 120), ("CCC", 9)):
        close = 100.0
        for i in range(size):
            close *= 1 + rng.uniform(-0.01, 0.0102)
            rows.append((symbol, start + dt.timedelta(minutes=30 * i), close, close + 1, close - 1, close, None))
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double")
    scores = run_experiments(bars, str(tmp_path / "run"), [4, 12], [0.005, 0.02])
    found = {tuple(row)[:3]: row for row in compare_experiments(scores, bars.select("symbol").distinct(), [4, 12], [0.005, 0.02]).collect()}
    assert len(found) == 12 and found["CCC", 12, 0.02].train_rows == 0 and not found["CCC", 12, 0.02].best

    closes, groups = defaultdict(dict), defaultdict(list)
    for symbol, ts, *_, close, _ in rows:
        closes[symbol][ts] = close
    for row in scores.collect():
        ahead = closes[row.symbol][row.ts + dt.timedelta(minutes=30 * row.foresight)]
        assert row.long == (ahead / closes[row.symbol][row.ts] > 1 + row.buy_threshold)
        groups[row.symbol, row.foresight, row.buy_threshold, row.split].append((row.score, row.long))
    for (symbol, h, buy), row in found.items():
        own = [groups[symbol, h, buy, split] for split in ("training", "validation", "test")]
        assert [row.train_rows, row.validation_rows, row.test_rows] == [len(part) for part in own]
        assert sum(map(len, own)) == max(0, len(closes[symbol]) - 7 - h) and row.train_longs == sum(long for _, long in own[0])
        for auc, part in zip((row.train_auc, row.validation_auc, row.test_auc), own, strict=True):
            assert auc == (None if area(part) is None else pytest.approx(area(part)))
        assert row.train_auc is None or row.train_auc > 0.5
    for symbol in ("AAA", "BBB"):
        own = [row for key, row in found.items() if key[0] == symbol and row.validation_auc is not None]
        best = min(own, key=lambda row: (-row.validation_auc, row.foresight, row.buy_threshold), default=None)
        assert [row for row in own if row.best] == ([best] if best else [])
    assert spark.read.parquet(str(tmp_path / "run" / "models")).count() == 8
