"""Jobs that label bars and cut them into training examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.calendar import calendar_columns
from candlewick.models.examples import fit_scaler
from candlewick.operators import align, horizon, influence, labels, scaling, sequences
from candlewick.plans.bars import clean_bars
from candlewick.schema import BAR_FIELDS
from candlewick.session import stored


def no_values() -> Column:
    return F.array().cast("array<double>")


def threshold_labels(
    spark: SparkSession, folder: str, h: int = 48, buy: float = 0.02, sell: float | None = None
) -> DataFrame:
    return labels.threshold_labels(clean_bars(spark, folder), h, buy, sell)


def _both_sides(spark: SparkSession, folder: str) -> DataFrame:
    return labels.threshold_labels(clean_bars(spark, folder), 48, 0.02, 0.02)


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return labels.label_counts(_both_sides(spark, folder))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    return labels.one_hot_labels(_both_sides(spark, folder))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return labels.class_weights(_both_sides(spark, folder))


def drop_consecutive_signals(spark: SparkSession, folder: str) -> DataFrame:
    return labels.drop_consecutive_signals(
        labels.threshold_labels(clean_bars(spark, folder), 48, 0.02, None)
    )


def multi_target_labels(
    spark: SparkSession, folder: str, targets: list[str] | None = None
) -> DataFrame:
    from candlewick.operators.align import align_inner

    targets = sorted(targets or ["NQZI", "ZYXT"])
    aligned = align_inner(clean_bars(spark, folder), targets)
    return labels.multi_target_labels(aligned, targets, 48, 0.02, 0.02)


def parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return labels.parameter_sweep(clean_bars(spark, folder))


def sequence_windows(spark: SparkSession, folder: str, n: int = 8, step: int = 1) -> DataFrame:
    return sequences.sequence_windows(clean_bars(spark, folder), n, step)


def chrono_split(spark: SparkSession, folder: str, validation: float = 0.2, test: float = 0.1) -> DataFrame:
    return sequences.chrono_split(clean_bars(spark, folder), validation, test).select("symbol", "ts", "split")


def assign_folds(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return sequences.assign_folds(clean_bars(spark, folder), k).select("symbol", "ts", "fold")


def shuffle_batches(spark: SparkSession, folder: str, batch_size: int = 32, seed: int = 42) -> DataFrame:
    examples = sequences.sequence_windows(clean_bars(spark, folder), 8, 4)
    return sequences.shuffle_batches(examples, batch_size, seed)


def latest_window(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    scaled = scaling.zscore(clean_bars(spark, folder))
    return sequences.latest_window(scaled, n)


def balance_classes(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return sequences.balance_classes(_both_sides(spark, folder), seed)


def sample_balanced_classes(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return sequences.sample_balanced_classes(_both_sides(spark, folder), seed)


def signal_windows_only(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence examples whose newest row is labelled long or short."""
    bars = clean_bars(spark, folder)
    windows = sequences.sequence_windows(bars, 8, 1)
    lab = labels.threshold_labels(bars, 48, 0.02, 0.02)
    return (
        windows.join(lab, ["symbol", "ts"])
        .where(F.col("label").isin("long", "short"))
        .select("symbol", "ts", "label")
    )


def stack_symbol_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: labels as indicators, rows without a horizon dropped, then z-scores."""
    bars = clean_bars(spark, folder)
    lab = labels.threshold_labels(bars, 48, 0.02, 0.02)
    kept = bars.join(lab.select("symbol", "ts", "label"), ["symbol", "ts"])
    scaled = scaling.apply_zscore(kept, scaling.fit_zscore(kept))
    return scaled.select(
        "symbol", "ts", *[f"z_{f}" for f in BAR_FIELDS],
        *[(F.col("label") == s).cast("int").alias(s) for s in ("long", "short", "none")],
    )


def regression_mse(spark: SparkSession, folder: str) -> DataFrame:
    """Error of a previous-value stand-in prediction per symbol and split."""
    fmr = horizon.forward_max_return(clean_bars(spark, folder), 48)
    split = sequences.chrono_split(fmr, 0.2, 0.1)
    prev = F.lag("max_return").over(Window.partitionBy("symbol").orderBy("ts"))
    scored = split.withColumn("prediction", prev).where(F.col("prediction").isNotNull())
    return scored.groupBy("symbol", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col("max_return") - F.col("prediction"), 2)).alias("mse"),
    )


def feature_rows(bars: DataFrame, target: str, h: int = 48) -> DataFrame:
    """One target's labelled rows with split, z-scores fitted on training rows, and calendar features.

    ``f`` is ``[z_open, z_high, z_low, z_close, (z_volume), day, month,
    weekday, minute]``; volume is included only when the target has it.
    """
    own = bars.where(F.col("symbol") == target)
    fmr = horizon.forward_max_return(own, h).select("symbol", "ts", "max_return")
    rows = own.join(fmr, ["symbol", "ts"])
    rows = sequences.chrono_split(rows, 0.2, 0.1)
    stats = scaling.fit_zscore(rows.where(F.col("split") == "training"))
    scaled = scaling.apply_zscore(rows, stats)
    has_volume = F.col("_mean_volume").isNotNull()
    cal = calendar_columns(F.col("ts"))
    f = F.concat(
        F.array(*[F.col(f"z_{c}") for c in ("open", "high", "low", "close")]),
        F.when(has_volume, F.array(F.col("z_volume"))).otherwise(F.array().cast("array<double>")),
        F.array(*[cal[n].cast("double") for n in ("day", "month", "weekday", "minute")]),
    )
    return scaled.join(stats.select("symbol", "_mean_volume"), "symbol").select(
        "symbol", "ts", "split", "close", "max_return", f.alias("f")
    )


def split_windows(rows: DataFrame, n: int = 8, train_step: int = 4, other_step: int = 1) -> DataFrame:
    """Windows of ``n`` consecutive rows inside each split, stepping from the split's newest row."""
    key = ["symbol", "split"]
    asc = Window.partitionBy(*key).orderBy("ts")
    desc = Window.partitionBy(*key).orderBy(F.desc("ts"))
    step = F.when(F.col("split") == "training", train_step).otherwise(other_step)
    frame = asc.rowsBetween(-(n - 1), 0)
    return (
        rows.withColumn("_rn", F.row_number().over(asc))
        .withColumn("_d", F.row_number().over(desc) - 1)
        .withColumn("_x", F.collect_list(F.struct(F.col("ts").alias("t"), F.col("f").alias("v"))).over(frame))
        .where((F.col("_rn") >= n) & (F.col("_d") % step == 0))
        .select(
            "symbol", "ts", "split",
            F.transform("_x", lambda e: e["v"]).alias("x"),
            F.col("max_return").alias("y"),
            F.col("close").alias("price"),
        )
    )


def panel_examples(
    spark: SparkSession, folder: str, targets: list[str] | None = None, inputs: list[str] | None = None,
    interval: str = "30T", lags: tuple[int, ...] = (), n: int = 8, h: int = 48,
) -> DataFrame:
    """Scaled sequence examples for several targets from the aligned bars of several symbols.

    Symbols are aligned on all their times once each has a bar, carrying bars
    forward, if the round-the-clock instrument is among them, else on common
    times.  All offsets count aligned times.  ``y`` and ``price`` follow the
    sorted targets; features are scaled by the training rows.
    """
    targets = sorted(set(targets or ["NQZI", "ZYXT"]))
    symbols = sorted({*targets, *(inputs or ["NQZI", "VLTZ", "ZYXT"])})
    panel = align.aligned_panel(clean_bars(spark, folder, interval), symbols)
    has_volume = F.max(F.col("volume").isNotNull()).over(Window.partitionBy("symbol"))
    best = horizon.forward_max_return(panel, h).select("symbol", "ts", F.col("max_return").alias("best"))
    lagged = horizon.lag_features(panel, interval, lags)
    is_target = F.col("symbol").isin(targets)
    lag_values = F.array(*[F.col(f"close_lag_{k}") for k in lags]).cast("array<double>")
    own = F.struct(
        "symbol",
        F.concat(F.array("open", "high", "low", "close"), F.when(has_volume, F.array("volume")).otherwise(no_values())).alias("f"),
        F.when(is_target, lag_values).otherwise(no_values()).alias("lags"),
        is_target.alias("target"), "best", "close",
    )
    rows = panel.join(best, ["symbol", "ts"]).join(lagged, ["symbol", "ts"]).select("ts", own.alias("own"))
    rows = rows.groupBy("ts").agg(F.array_sort(F.collect_list("own")).alias("own"))
    wanted = F.filter("own", lambda x: x["target"])
    cal = calendar_columns(F.col("ts"))
    features = F.concat(
        F.flatten(F.transform("own", lambda x: x["f"])),
        F.flatten(F.transform("own", lambda x: x["lags"])),
        F.array(*[cal[name].cast("double") for name in ("day", "month", "weekday", "minute")]),
    )
    rows = rows.select(
        F.lit("panel").alias("symbol"), "ts", features.alias("f_raw"),
        F.transform(wanted, lambda x: x["best"]).alias("max_return"), F.transform(wanted, lambda x: x["close"]).alias("close"),
    ).where(~F.exists("f_raw", lambda x: x.isNull()))
    rows = stored(sequences.chrono_split(rows, 0.2, 0.1), "panel-rows")
    scaler = fit_scaler(rows.where(F.col("split") == "training"))
    rows = rows.withColumns({"_m": scaler.select("mean").scalar(), "_s": scaler.select("std").scalar()})
    scaled = F.transform(
        "f_raw", lambda x, i: F.when(F.get("_s", i) == 0, 0.0).otherwise((x - F.get("_m", i)) / F.get("_s", i))
    )
    return split_windows(rows.withColumn("f", scaled), n).select("ts", "split", "x", "y", "price")


def assemble_examples(spark: SparkSession, folder: str, target: str = "ZYXT", persist_path: str | None = None) -> DataFrame:
    """Scaled regression examples of one target with their split, written once and read back."""
    from candlewick.session import new_run_dir

    examples = split_windows(feature_rows(clean_bars(spark, folder), target))
    path = persist_path or new_run_dir(spark, "examples")
    examples.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rank_input_symbols(spark: SparkSession, folder: str, h: int = 48, buy: float = 0.02) -> DataFrame:
    """For each target, all symbols by how closely their rises go with its later long signals in training rows."""
    return influence.input_ranking(clean_bars(spark, folder), h, buy)
