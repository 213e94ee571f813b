"""The bar store, vendor files, replayed fetches and streams on small rows (all values are made up)."""

import datetime as dt
import os
import re
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from candlewick.operators import evaluation
from candlewick.plans import models
from candlewick.session import new_run_dir

T0 = dt.datetime(2024, 1, 2, 9, 30)
BAR = "open double, high double, low double, close double, volume double"


def minute(i):
    return T0 + dt.timedelta(minutes=i)


def test_time_filters_do_not_depend_on_the_drivers_zone():
    """A New York driver keeps the same bars as one in UTC."""
    code = """
import datetime as dt
from candlewick.operators.select import clip_range, filter_year, stale_symbols
from candlewick.session import local_session
spark = local_session(cores=1)
rows = [("A", t) for t in ("2000-12-31 23:30:00", "2001-01-01 02:00:00", "2001-01-02 16:00:00")]
bars = spark.createDataFrame(rows, "symbol string, t string").selectExpr("symbol", "cast(t as timestamp_ntz) ts")
edge = dt.datetime(2001, 1, 1, 2)
print("FOUND", filter_year(bars, 2000).count(), clip_range(bars, edge, edge).count(),
      stale_symbols(bars, dt.datetime(2001, 1, 2, 20)).first()["current"])
"""
    for zone in ("America/New_York", "UTC"):
        run = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": zone, "PYTHONPATH": os.getcwd()}, capture_output=True, text=True)
        assert "FOUND 2 1 True" in run.stdout, run.stderr[-2000:]


def test_models_beat_their_bars(spark, sf001):
    """Better than the mean of the training rows, and than one class for all."""
    scored = models.train_regressor(spark, sf001).toPandas()
    known = models.build_training_set(spark, sf001).where("split = 'training'").agg(F.avg("y")).first()[0]
    assert ((scored.y - scored.prediction) ** 2).mean() < ((scored.y - known) ** 2).mean()
    for job in (models.train_classifier, models.cross_validate):
        found = job(spark, sf001).toPandas()
        assert (found.label == found.predicted).groupby(found.label).mean().mean() > 0.5


def test_stopped_search_resumes(spark, sf001):
    """Logged trials keep their time; only the missing ones run."""
    log = f"{new_run_dir(spark, 'tuning-test')}/log"
    first = {row.trial: row.seconds for row in models.tune_hyperparameters(spark, sf001, budget=2, log_path=log).collect()}
    rows = models.tune_hyperparameters(spark, sf001, budget=3, log_path=log).collect()
    assert len(rows) == 3 and sum(row.best for row in rows) == 1
    assert {row.trial: row.seconds for row in rows if row.trial in first} == first
    assert min(rows, key=lambda row: (row.loss, int(row.trial))).best


def test_roc_of_a_worked_example(spark):
    rows = [(1, "none", 0.9), (1, "long", 0.8), (1, "none", 0.7), (1, "long", 0.1)]
    attached = spark.createDataFrame([(m, lab, s, 1, None) for m, lab, s in rows], "model_id int, label string, none_score double, sides int, short_score double")
    counts = evaluation.class_score_counts(attached, attached.select("model_id").distinct())
    curve = evaluation.roc_curve(counts)
    points = [(row.fpr, row.tpr) for row in curve.orderBy(F.desc("threshold")).collect()]
    assert points == [(0, 0), (0, 0.5), (0.5, 0.5), (0.5, 1), (1, 1)]
    assert evaluation.roc_auc(counts).first()["auc"] == 0.75
