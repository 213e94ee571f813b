"""Panels of several symbols, registered series and the refreshed store."""

import pytest
from pyspark.sql import functions as F

from candlewick.plans import datasets, models, signals
from candlewick.session import new_run_dir
from candlewick.sources.tables import read_table


def test_future_bars_change_no_earlier_feature(spark, sf001):
    """Without the newest tenth of the bars, the features known before stay the same up to scaling."""
    folder = new_run_dir(spark, "panel-test")
    bars = read_table(spark, sf001, "bars")
    bars.withColumn("close", F.when(F.col("ts") > "2023-02-05", F.col("close") * 2).otherwise(F.col("close"))).write.parquet(
        f"{folder}/bars.parquet"
    )
    panels = [datasets.panel_examples(spark, place, lags=(1,)).where("split = 'training'").toPandas() for place in (sf001, folder)]
    before, after = (panel.set_index("ts").sort_index() for panel in panels)
    assert len(before) and before.index.equals(after.index)
    for own, other in zip(before.x, after.x, strict=True):
        assert [list(row) for row in own] == [pytest.approx(list(row)) for row in other]


def test_panel_shape(spark, sf001):
    rows = datasets.panel_examples(spark, sf001, ["NQZI"], ["VLTZ"], lags=(1, 2)).collect()
    assert {len(row.x) for row in rows} == {8}
    assert {len(values) for row in rows for values in row.x} == {4 + 4 + 2 + 4}
    assert {len(row.y) for row in rows} == {len(row.price) for row in rows} == {1}


def test_registered_series_are_numbered_without_gaps(spark, sf001):
    found = signals.registered_series(spark, sf001).groupBy("model_id", "symbol")
    for row in found.agg(F.min("row").alias("low"), F.max("row").alias("high"), F.count("*").alias("n")).collect():
        assert (row.low, row.high) == (0, row.n - 1)


def test_a_registered_specification_is_trained_and_recommended(spark, sf001):
    """VLTZ over three hours, with a short side; its training scores must order signals better than chance."""
    rows = [row for row in models.train_specifications(spark, sf001, [8]).collect()]
    assert {row.spec_id for row in rows} == {8} and {row.split for row in rows} == {"training", "validation", "test", None}
    assert all(len(row.scores) == 3 and 0 <= min(row.scores) <= max(row.scores) <= 1 for row in rows)
    assert all((row.y is None) == (row.split is None) for row in rows)
    training = [row for row in rows if row.split == "training"]
    for position in range(3):
        ones = [row.scores[position] for row in training if row.y[position]]
        others = [row.scores[position] for row in training if not row.y[position]]
        if ones and others:
            wins = sum((one > other) + (one == other) / 2 for one in ones for other in others)
            assert wins / len(ones) / len(others) > 0.5
    newest = models.recommend_latest(spark, sf001, [8]).first()
    assert newest.ts == max(row.ts for row in rows) and newest.side in ("long", "short", "none")
    assert (newest.symbol is None) == (newest.side == "none")
