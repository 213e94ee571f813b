"""Tuning-log summaries: per-study figures, best trials, folds and parameter text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A Python-literal value as written in a logged parameter dictionary:
# a number, True, False, None or single-quoted text.
_VALUE = r"(?:[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|True|False|None|'[^']*')"
_ENTRY = r"'[^']*'\s*:\s*" + _VALUE
DICT_PATTERN = r"^\s*\{\s*(?:" + _ENTRY + r"(?:\s*,\s*" + _ENTRY + r")*\s*,?)?\s*\}\s*$"
ENTRY_PATTERN = r"'([^']*)'\s*:\s*(" + _VALUE + r")"


def logged_trials(log: DataFrame) -> DataFrame:
    """The tuning log without repeated rows (a repeat shares study and log time)."""
    return log.dropDuplicates(["study_id", "logged_at"])


def _loss():
    return F.when(~F.isnan("loss"), F.col("loss"))


def trial_log_summary(log: DataFrame) -> DataFrame:
    rows = logged_trials(log)
    return rows.groupBy("study_id").agg(
        F.countDistinct("trial").alias("trials"),
        F.count(F.lit(1)).alias("runs"),
        F.avg("seconds").alias("mean_seconds"),
        F.min(_loss()).alias("best_loss"),
    )


def trial_losses(log: DataFrame) -> DataFrame:
    """A loss per trial: its lowest loss, or the mean over folds of each fold's lowest loss."""
    rows = logged_trials(log)
    per_fold = rows.groupBy("study_id", "trial", "fold").agg(F.min(_loss()).alias("_fl"))
    per_trial = per_fold.groupBy("study_id", "trial").agg(
        F.when(F.max(F.col("fold").isNotNull().cast("int")) == 1, F.avg("_fl"))
        .otherwise(F.min("_fl")).alias("loss")
    )
    first = rows.groupBy("study_id", "trial").agg(
        F.min_by("params", "logged_at").alias("params"),
        F.min("logged_at").alias("first_logged_at"),
    )
    return per_trial.join(first, ["study_id", "trial"])


def best_trial(log: DataFrame) -> DataFrame:
    losses = trial_losses(log).where(F.col("loss").isNotNull())
    w = Window.partitionBy("study_id").orderBy("loss", "first_logged_at", "trial")
    return losses.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "study_id", "trial", "loss", "params"
    )


def cv_summary(log: DataFrame) -> DataFrame:
    rows = logged_trials(log).where(F.col("fold").isNotNull())
    per_fold = rows.groupBy("study_id", "trial", "fold").agg(
        F.min(_loss()).alias("_fl"), F.max("accuracy").alias("_fa")
    )
    return per_fold.groupBy("study_id", "trial").agg(
        F.count("_fl").alias("folds"),
        F.avg("_fl").alias("mean_loss"),
        F.avg("_fa").alias("mean_accuracy"),
    )


def parse_hyperparams(log: DataFrame) -> DataFrame:
    """One row per logged parameter: name and value as text.

    Numbers keep their written form, booleans become ``true``/``false``,
    ``None`` becomes null and quoted text loses its quotes.  Text that is
    not a dictionary of such entries yields no rows.
    """
    rows = logged_trials(log).where(F.col("params").rlike(DICT_PATTERN))
    pairs = rows.select(
        "study_id", "logged_at", "trial",
        F.arrays_zip(
            F.regexp_extract_all("params", F.lit(ENTRY_PATTERN), 1).alias("name"),
            F.regexp_extract_all("params", F.lit(ENTRY_PATTERN), 2).alias("value"),
        ).alias("_e"),
    ).select("study_id", "logged_at", "trial", F.explode("_e").alias("_e"))
    raw = F.col("_e.value")
    value = (
        F.when(raw == "True", "true")
        .when(raw == "False", "false")
        .when(raw == "None", F.lit(None).cast("string"))
        .when(raw.startswith("'"), F.expr("substring(_e.value, 2, length(_e.value) - 2)"))
        .otherwise(raw)
    )
    return pairs.select("study_id", "logged_at", "trial", F.col("_e.name").alias("name"), value.alias("value"))


def append_trials(trials: DataFrame, path: str) -> None:
    """Append new trial rows to the log; earlier rows are never rewritten."""
    trials.write.mode("append").parquet(path)
