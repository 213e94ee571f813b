"""Jobs over the prediction log: named scores, signals, backtests and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import evaluation, lateness, signals
from candlewick.plans.bars import scanned_bars
from candlewick.schema import BAR_FIELDS
from candlewick.sources.bars import scan_bars_with_arrival
from candlewick.sources.tables import read_table


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return signals.prediction_rows(
        read_table(spark, folder, "prediction_log"), read_table(spark, folder, "model_registry")
    )


def label_scores(spark: SparkSession, folder: str) -> DataFrame:
    return signals.label_scores(_rows(spark, folder))


def argmax(spark: SparkSession, folder: str) -> DataFrame:
    return signals.argmax_scores(read_table(spark, folder, "prediction_log"))


def recommend(spark: SparkSession, folder: str) -> DataFrame:
    return signals.recommend(_rows(spark, folder))


def confident_signals(spark: SparkSession, folder: str, threshold: float = 0.99) -> DataFrame:
    return signals.confident_signals(_rows(spark, folder), threshold).drop("foresight", "hindsight_interval")


def _numbered(spark: SparkSession, folder: str, threshold: float = 0.99) -> DataFrame:
    return signals.number_rows(signals.confident_signals(_rows(spark, folder), threshold))


def signal_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    return signals.signal_cooldown(_numbered(spark, folder))


def model_series(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.model_series(scanned_bars(spark, folder), read_table(spark, folder, "model_registry"))


def registered_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each registered model's target series at its interval, bars numbered from 0."""
    models = read_table(spark, folder, "model_registry").select(
        "model_id", F.explode(F.array_distinct("targets")).alias("symbol"), F.col("hindsight_interval").alias("interval")
    )
    return model_series(spark, folder).join(models, ["symbol", "interval"]).select(
        "model_id", "symbol", (F.col("rn") - 1).cast("bigint").alias("row"), "ts", *BAR_FIELDS
    )


def signal_returns(spark: SparkSession, folder: str) -> DataFrame:
    conf = signals.confident_signals(_rows(spark, folder))
    return signals.price_signals(conf, model_series(spark, folder))


def _trades(spark: SparkSession, folder: str):
    numbered = _numbered(spark, folder)
    accepted = signals.signal_cooldown(numbered)
    meta = numbered.select("pred_id", "foresight", "hindsight_interval")
    priced = signals.price_signals(accepted.join(meta, "pred_id"), model_series(spark, folder))
    return numbered, accepted, priced


def cumulative_pnl(spark: SparkSession, folder: str) -> DataFrame:
    numbered, _, priced = _trades(spark, folder)
    return signals.cumulative_pnl(numbered, priced).drop("has_trade")


def pnl_summary(spark: SparkSession, folder: str) -> DataFrame:
    numbered, _, priced = _trades(spark, folder)
    return signals.pnl_summary(signals.cumulative_pnl(numbered, priced))


def backtest_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: predictions, confident signals, accepted and priced trades, then the capital summary."""
    numbered, accepted, priced = _trades(spark, folder)
    counts = numbered.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("side") != "none").alias("signals"),
    )
    acc = accepted.groupBy("model_id").agg(F.count(F.lit(1)).alias("accepted"))
    summary = signals.pnl_summary(signals.cumulative_pnl(numbered, priced))
    return (
        counts.join(acc, "model_id", "left")
        .join(summary, "model_id", "left")
        .fillna(0, ["accepted"])
    )


def top_signals(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return signals.top_signals(signals.label_scores(_rows(spark, folder)), k)


def attached(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.attach_predictions(_rows(spark, folder), model_series(spark, folder))


def attach_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return attached(spark, folder).drop("sides")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_matrix(attached(spark, folder))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.classification_metrics(attached(spark, folder))


def class_score_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per distinct score, for models with one target."""
    single = read_table(spark, folder, "model_registry").where(F.size("targets") == 1)
    return evaluation.class_score_counts(attached(spark, folder), single)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_curve(class_score_counts(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_auc(class_score_counts(spark, folder))


def operating_points(spark: SparkSession, folder: str, level: float = 0.6) -> DataFrame:
    return evaluation.operating_points(roc_curve(spark, folder), level)


def audit_late_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged prediction and input symbol: bars read, and what of them came or changed after it was scored."""
    registry = read_table(spark, folder, "model_registry")
    series = evaluation.model_series(scanned_bars(spark, folder), registry.withColumn("targets", F.col("inputs")))
    delivered = scan_bars_with_arrival(read_table(spark, folder, "bars"))
    return lateness.late_inputs(read_table(spark, folder, "prediction_log"), registry, delivered, series)
