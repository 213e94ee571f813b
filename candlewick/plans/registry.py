"""Jobs over the model registry, the prediction store and the tuning log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import registry as reg
from candlewick.operators import trials
from candlewick.session import new_run_dir
from candlewick.sources.tables import read_table


def spec_key(spark: SparkSession, folder: str) -> DataFrame:
    return reg.spec_keys(read_table(spark, folder, "model_registry"))


def lookup_model(spark: SparkSession, folder: str, spec: reg.ModelSpec | None = None) -> DataFrame:
    return reg.lookup_model(read_table(spark, folder, "model_registry"), spec or reg.ModelSpec())


def register_best_model(spark: SparkSession, folder: str, registry_root: str | None = None) -> DataFrame:
    """Fold registrations into one holder per specification and write it as a new registry version."""
    best = reg.register_best_model(read_table(spark, folder, "model_registry"))
    root = registry_root or new_run_dir(spark, "registry")
    version = f"{root}/version={uuid.uuid4().hex}"
    best.write.mode("errorifexists").parquet(version)
    return spark.read.parquet(version)


def prediction_store(spark: SparkSession, folder: str, model_id: int = 1, store_path: str | None = None) -> DataFrame:
    """Store the predictions under their specification key and read back one key's partition."""
    registry = read_table(spark, folder, "model_registry")
    keyed = reg.keyed_predictions(read_table(spark, folder, "prediction_log"), registry)
    path = store_path or new_run_dir(spark, "predictions")
    reg.write_prediction_store(keyed, path)
    key = reg.spec_keys(registry).where(F.col("model_id") == model_id).select("spec_key").first()
    stored = spark.read.parquet(path)
    wanted = stored.where(F.col("spec_key") == key["spec_key"]) if key else stored.limit(0)
    return wanted.select("spec_key", "pred_id", "model_id", "ts", "scores", "logged_at")


def trial_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trials.trial_log_summary(read_table(spark, folder, "trial_log"))


def best_trial(spark: SparkSession, folder: str) -> DataFrame:
    return trials.best_trial(read_table(spark, folder, "trial_log"))


def parse_hyperparams(spark: SparkSession, folder: str) -> DataFrame:
    return trials.parse_hyperparams(read_table(spark, folder, "trial_log"))


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trials.cv_summary(read_table(spark, folder, "trial_log"))
