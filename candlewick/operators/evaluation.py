"""Predictions beside realised labels, and the classification metrics over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.arrays import argmax
from candlewick.functions.timeparse import bucket_start, interval_seconds_col
from candlewick.operators.quality import drop_incomplete
from candlewick.operators.ranking import score_counts, separation
from candlewick.operators.resample import mean_ignoring_nan
from candlewick.schema import BAR_FIELDS


def model_series(bars: DataFrame, registry: DataFrame) -> DataFrame:
    """Clean bars of every model target at that model's interval, numbered in time order.

    The (symbol, interval) pairs come from the fixed registry and are
    broadcast; each delivered bar is bucketed once per interval its symbol
    needs, and the mean aggregate is partial before the shuffle.
    Output: ``(symbol, interval, rn, ts, open..volume)``.
    """
    needed = (
        registry.select(F.explode("targets").alias("symbol"), F.col("hindsight_interval").alias("interval"))
        .distinct()
        .withColumn("_secs", interval_seconds_col(F.col("interval")))
        .where(F.col("_secs").isNotNull())
    )
    bucketed = bars.join(F.broadcast(needed), "symbol").withColumn(
        "ts", bucket_start(F.col("ts"), F.col("_secs"))
    )
    resampled = bucketed.groupBy("symbol", "interval", "ts").agg(
        *[mean_ignoring_nan(f).alias(f) for f in BAR_FIELDS]
    )
    clean = drop_incomplete(resampled, ["symbol", "interval"])
    w = Window.partitionBy("symbol", "interval").orderBy("ts")
    return clean.withColumn("rn", F.row_number().over(w))


def attach_predictions(rows: DataFrame, series: DataFrame) -> DataFrame:
    """Each prediction's scores per target beside that target's realised label at the bar.

    The label compares the close ``foresight`` bars ahead with the bar's
    close against the model's thresholds; it is null when the bar or its
    horizon is missing.
    """
    per_target = rows.select(
        "pred_id", "model_id", "ts", "sides", "scores", "foresight", "buy_threshold",
        "sell_threshold", F.col("hindsight_interval").alias("interval"),
        F.posexplode("sorted_targets").alias("_i", "symbol"),
    ).select(
        "*",
        F.element_at("scores", (F.col("_i") * F.col("sides") + 1).cast("int")).alias("long_score"),
        F.when(F.col("sides") == 2, F.element_at("scores", (F.col("_i") * 2 + 2).cast("int"))).alias("short_score"),
        F.element_at("scores", -1).alias("none_score"),
    )
    now = series.select("symbol", "interval", "ts", "rn", F.col("close").alias("_close"))
    later = series.select("symbol", "interval", F.col("rn").alias("_ahead"), F.col("close").alias("_future"))
    joined = (
        per_target.join(now, ["symbol", "interval", "ts"], "left")
        .withColumn("_ahead", F.col("rn") + F.col("foresight"))
        .join(later, ["symbol", "interval", "_ahead"], "left")
    )
    ratio = F.try_divide(F.col("_future"), F.col("_close"))
    label = (
        F.when(ratio.isNull(), F.lit(None).cast("string"))
        .when(ratio > F.lit(1.0) + F.col("buy_threshold"), "long")
        .when(F.col("sell_threshold").isNotNull() & (ratio < F.lit(1.0) - F.col("sell_threshold")), "short")
        .otherwise("none")
    )
    return joined.select(
        "pred_id", "model_id", "ts", "symbol", label.alias("label"),
        "long_score", "short_score", "none_score", "sides",
    )


def _class_vector(df: DataFrame):
    vec = F.when(
        F.col("sides") == 2, F.array("long_score", "short_score", "none_score")
    ).otherwise(F.array("long_score", "none_score"))
    names = F.when(
        F.col("sides") == 2, F.array(F.lit("long"), F.lit("short"), F.lit("none"))
    ).otherwise(F.array(F.lit("long"), F.lit("none")))
    return vec, names


def with_predicted(attached: DataFrame) -> DataFrame:
    vec, names = _class_vector(attached)
    labelled = attached.where(F.col("label").isNotNull()).withColumn("_vec", vec).withColumn("_names", names)
    return labelled.withColumn(
        "predicted", F.element_at("_names", argmax(F.col("_vec")) + 1)
    )


def confusion_matrix(attached: DataFrame) -> DataFrame:
    """Rows per model, realised label and predicted class (first maximum)."""
    return with_predicted(attached).groupBy("model_id", "label", "predicted").agg(
        F.count(F.lit(1)).alias("n")
    )


def classification_metrics(attached: DataFrame) -> DataFrame:
    """Accuracy and clipped cross-entropy of the normalised score vectors, per model."""
    scored = with_predicted(attached)
    true_pos = F.array_position("_names", F.col("label"))
    share = F.try_divide(F.element_at("_vec", true_pos.cast("int")), F.aggregate("_vec", F.lit(0.0), lambda a, x: a + x))
    clipped = F.least(F.greatest(share, F.lit(1e-7)), F.lit(1 - 1e-7))
    return scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-F.log(clipped)).alias("cross_entropy"),
    )


def class_score_counts(attached: DataFrame, single_target_models: DataFrame) -> DataFrame:
    """Counts per model and distinct score (``threshold``) of the class at position 1.

    Positives are rows whose label is that class (``none`` for long-only
    models, ``short`` otherwise).
    """
    rows = attached.where(F.col("label").isNotNull()).join(single_target_models.select("model_id"), "model_id")
    positive = F.when(F.col("sides") == 2, "short").otherwise("none")
    score = F.when(F.col("sides") == 2, F.col("short_score")).otherwise(F.col("none_score"))
    return score_counts(rows.withColumn("threshold", score), ["model_id"], "threshold", F.col("label") == positive)


def roc_curve(counts: DataFrame) -> DataFrame:
    """False and true positive rates at every distinct score, from no row at an infinite threshold on.

    Rates are null for models that lack positives or others.
    """
    valid = (F.col("all_positives") > 0) & (F.col("all_others") > 0)
    own = F.struct(
        "threshold",
        F.when(valid, (F.col("others_above") + F.col("others")) / F.col("all_others")).alias("fpr"),
        F.when(valid, (F.col("positives_above") + F.col("positives")) / F.col("all_positives")).alias("tpr"),
    )
    start = F.struct(F.lit(float("inf")).alias("threshold"), F.when(valid, 0.0).alias("fpr"), F.when(valid, 0.0).alias("tpr"))
    highest = F.col("positives_above") + F.col("others_above") == 0
    return counts.select("model_id", F.inline(F.when(highest, F.array(start, own)).otherwise(F.array(own))))


def roc_auc(counts: DataFrame) -> DataFrame:
    """Area under each model's curve, rounded half-even to three decimals."""
    return separation(counts, ["model_id"]).withColumn("auc", F.bround("auc", 3))


def operating_points(curve: DataFrame, level: float = 0.6) -> DataFrame:
    """Best sensitivity at specificity >= level, and best specificity at sensitivity >= level."""
    spec = 1 - F.col("fpr")
    return curve.groupBy("model_id").agg(
        F.max(F.when(spec >= level, F.col("tpr"))).alias("sensitivity_at_specificity"),
        F.max(F.when(F.col("tpr") >= level, spec)).alias("specificity_at_sensitivity"),
    )
