"""Jobs that build training sets, fit, tune and apply models."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.models import experiments, specifications, train
from candlewick.models.examples import class_examples, fit_scaler, regression_examples, scaled_features
from candlewick.operators import registry as reg
from candlewick.operators import versions
from candlewick.operators.align import aligned_panel
from candlewick.operators.quality import drop_incomplete
from candlewick.operators.resample import resample_mean
from candlewick.plans.bars import clean_bars, scanned_bars
from candlewick.session import exists, new_run_dir, stored
from candlewick.sources.tables import read_table

#: The specification of the classifier that is fitted by default.
CLASSIFIER = reg.ModelSpec(
    foresight=48, hindsight=8, buy_threshold=0.02, sell_threshold=None, targets=("ZYXT",), inputs=("ZYXT",)
)


def train_regressor(spark: SparkSession, folder: str, target: str = "ZYXT", out_root: str | None = None) -> DataFrame:
    """Fit boosted trees to the best return within 48 bars; test-row predictions."""
    root = out_root or new_run_dir(spark, "regressor")
    examples = train.prepared_regression(clean_bars(spark, folder), target, f"{root}/examples")
    spec = reg.ModelSpec(targets=(target,), inputs=(target,), hindsight=8)
    test, report = train.train_regressor(examples, f"{root}/models", spec)
    spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").json(f"{root}/report")
    return test


def _classes(sell: float | None) -> list[str]:
    return ["long", "short", "none"] if sell is not None else ["long", "none"]


def fit_and_register_classifier(
    spark: SparkSession, folder: str, target: str = "ZYXT", sell: float | None = None, root: str | None = None
):
    """Fit the weighted classifier, save it with its scaler and specification, and register it."""
    root = root or new_run_dir(spark, "classifier")
    bars = clean_bars(spark, folder)
    ex = stored(class_examples(bars, target, sell=sell), "class-examples")
    scaler = fit_scaler(ex.where(F.col("split") == "training"))
    scaler_path = f"{root}/scaler"
    scaler.write.mode("overwrite").parquet(scaler_path)
    scaler = spark.read.parquet(scaler_path)
    examples = train._persist(scaled_features(ex, scaler), f"{root}/examples")
    classes = _classes(sell)
    model = train.fit_classifier(examples.where(F.col("split") == "training"))
    scored = train.class_scores(model, examples, classes)
    val = scored.where(F.col("split") == "validation")
    acc_row = val.agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("a")).first()
    accuracy = acc_row["a"] if acc_row and acc_row["a"] is not None else 0.0
    spec = reg.ModelSpec(foresight=48, hindsight=8, buy_threshold=0.02, sell_threshold=sell,
                         targets=(target,), inputs=(target,))
    model_path = f"{root}/model"
    model.write().overwrite().save(model_path)
    known = read_table(spark, folder, "model_registry").agg(F.max("model_id")).first()[0] or 0
    registration = spark.createDataFrame(
        [(known + 1, spec.foresight, spec.hindsight, spec.buy_threshold, spec.sell_threshold, spec.hindsight_interval,
          1, 1, list(spec.targets), list(spec.inputs), float(accuracy), model_path)],
        "model_id int, foresight int, hindsight int, buy_threshold double, sell_threshold double, "
        "hindsight_interval string, n_tickers int, n_target_tickers int, targets array<string>, "
        "inputs array<string>, validation_accuracy double, model_path string",
    ).withColumn("registered_at", F.localtimestamp())
    registration.write.mode("append").parquet(f"{root}/registry")
    best = reg.register_best_model(spark.read.parquet(f"{root}/registry"))
    best.write.parquet(new_run_dir(spark, "registry-version"))
    return spec, scored, f"{root}/registry", scaler_path


def train_classifier(spark: SparkSession, folder: str, target: str = "ZYXT", sell: float | None = None) -> DataFrame:
    """Weighted multinomial logistic regression; test rows with label, prediction and class scores."""
    _, scored, _, _ = fit_and_register_classifier(spark, folder, target, sell)
    return scored.where(F.col("split") == "test").select("symbol", "ts", "label", "predicted", "scores")


def cross_validate(spark: SparkSession, folder: str, target: str = "ZYXT", k: int = 5, sell: float | None = None) -> DataFrame:
    """Out-of-fold predictions over time folds; the per-fold report is written beside them."""
    root = new_run_dir(spark, "cv")
    ex = train._persist(class_examples(clean_bars(spark, folder), target, sell=sell, split=False), f"{root}/examples")
    result, report = train.cross_validate(ex, _classes(sell), k)
    spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").json(f"{root}/report")
    return result


def tune_hyperparameters(spark: SparkSession, folder: str, target: str = "ZYXT", budget: int = 50,
                         log_path: str | None = None) -> DataFrame:
    """Search the linear model's settings by validation error; every trial is logged; best is refitted."""
    root = new_run_dir(spark, "tuning")
    examples = train.prepared_regression(clean_bars(spark, folder), target, f"{root}/examples")
    log = log_path or f"{root}/trial_log"
    trials = train.tune(examples, log, budget)
    best = trials.where("best").collect()
    if best:
        params = {k: float(v) for k, v in best[0]["params"].items()}
        train.fit_linear(examples, params).write().overwrite().save(f"{root}/best_model")
    return trials.select("trial", "params", "loss", "seconds", "best")


def score_batch(
    spark: SparkSession, folder: str, spec: reg.ModelSpec = CLASSIFIER, root: str | None = None
) -> DataFrame:
    """Find the registered model matching the specification, load it and score every example, the newest included.

    Models, their scaler and their registry are those that an earlier
    ``fit_and_register_classifier`` left under ``root``.  Without any there, the
    usual classifier is fitted first.
    """
    root = root or new_run_dir(spark, "classifier")
    if not exists(spark, f"{root}/registry/_SUCCESS"):
        fit_and_register_classifier(spark, folder, root=root)
    model_id, model_path = reg.find_model(spark.read.parquet(f"{root}/registry"), spec)
    model = LogisticRegressionModel.load(model_path)
    bars = clean_bars(spark, folder)
    ex = class_examples(
        bars, spec.targets[0], spec.hindsight, spec.foresight, spec.buy_threshold, spec.sell_threshold, split=False, labelled=False
    )
    scored = train.class_scores(model, scaled_features(ex, spark.read.parquet(f"{root}/scaler")), _classes(spec.sell_threshold))
    return scored.select(F.lit(model_id).alias("model_id"), "symbol", "ts", "label", "predicted", "scores")


def train_specifications(
    spark: SparkSession, folder: str, spec_ids: list[int] | None = None, root: str | None = None
) -> DataFrame:
    """Train, save and register a model for every registered specification, then score every bar.

    With ``spec_ids`` only these are trained.  Scores come from the saved model
    that the registry holds for the specification.
    """
    root = root or new_run_dir(spark, "specifications")
    registry = read_table(spark, folder, "model_registry")
    holders = reg.register_best_model(registry).select("spec_id")
    specs = registry.join(holders, F.col("model_id") == F.col("spec_id"), "left_semi").orderBy("model_id").collect()
    results, registered = [], []
    for spec in specs:
        if spec_ids and spec.model_id not in spec_ids:
            continue
        bars = clean_bars(spark, folder, spec.hindsight_interval)
        panel = aligned_panel(bars, sorted({*spec.targets, *spec.inputs}))
        rows = stored(specifications.panel_rows(panel, spec), "panel-rows")
        if rows.where(F.col("split") == "training").isEmpty():
            continue
        positions = len(set(spec.targets)) * (1 if spec.sell_threshold is None else 2) + 1
        path = f"{root}/models/{spec.model_id}"
        specifications.fit_positions(rows, positions, path)
        scored = specifications.score_positions(rows, positions, path)
        own = spec.asDict() | {"model_path": path, "validation_accuracy": specifications.accuracy(scored)}
        registered.append(own)
        results.append(scored.select(F.lit(spec.model_id).alias("spec_id"), "ts", "split", "y", "scores"))
    if not results:
        return spark.createDataFrame([], "spec_id int, ts timestamp_ntz, split string, y array<int>, scores array<double>")
    new = spark.createDataFrame(registered, registry.schema).withColumn("registered_at", F.localtimestamp())
    reg.register_best_model(new).write.mode("overwrite").parquet(f"{root}/registry")
    return reduce(DataFrame.unionByName, results)


def recommend_latest(spark: SparkSession, folder: str, spec_ids: list[int] | None = None) -> DataFrame:
    """One recommendation per specification, across all its targets, from its newest bars.

    No position is recommended if none scores as high as the best; else the
    first symbol and side with the best score.
    """
    newest = train_specifications(spark, folder, spec_ids).groupBy("spec_id").agg(
        F.max("ts").alias("ts"), F.max_by("scores", "ts").alias("scores")
    )
    return recommended(newest, read_table(spark, folder, "model_registry"))


def recommended(scored: DataFrame, registry: DataFrame) -> DataFrame:
    """``scored`` (spec_id, ts, scores) with the symbol and side of the first best score.

    Side ``none`` without a symbol is recommended if the last score is as high.
    """
    models = registry.select(
        F.col("model_id").alias("spec_id"), F.array_sort(F.array_distinct("targets")).alias("targets"),
        F.when(F.col("sell_threshold").isNull(), 1).otherwise(2).alias("sides"),
    )
    best = F.array_position("scores", F.array_max("scores")).cast("int") - 1
    none = F.element_at("scores", -1) == F.array_max("scores")
    return scored.join(models, "spec_id").select(
        "spec_id", "ts", "scores",
        F.when(~none, F.get("targets", F.floor(best / F.col("sides")).cast("int"))).alias("symbol"),
        F.when(none, "none").when(best % F.col("sides") == 0, "long").otherwise("short").alias("side"),
    )


def live_round(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One round of the live feed: update the store, score each specification's newest bars, recommend one position.

    ``root`` keeps the store and the models between rounds.  Models are trained
    in the first round, on the bars as delivered; later rounds only load them.
    New quote responses are applied before anything is scored, those applied
    earlier not again.  Specifications without a model are reported under
    ``root``/without_model.
    """
    root = root or new_run_dir(spark, "live")
    registry = read_table(spark, folder, "model_registry")
    if not exists(spark, f"{root}/registry/_SUCCESS"):
        train_specifications(spark, folder, root=root)
    if not versions.version_paths(spark, f"{root}/store"):
        versions.publish(scanned_bars(spark, folder).withColumn("origin", F.lit("store")), f"{root}/store")
    versions.extend_with_quotes(spark, f"{root}/store", read_table(spark, folder, "quote_payloads"))

    bars = versions.read_series(spark, f"{root}/store")
    traded = bars.where("origin != 'quotes' and volume is not null").select("symbol").distinct().withColumn("traded", F.lit(True))
    known = F.when((F.col("origin") != "quotes") | F.col("traded"), F.col("volume"))
    bars = stored(bars.join(traded, "symbol", "left").withColumn("volume", known).drop("traded"), "live-bars")

    models = spark.read.parquet(f"{root}/registry") if exists(spark, f"{root}/registry/_SUCCESS") else None
    paths = {row.model_id: row.model_path for row in models.collect()} if models else {}
    specs = registry.join(reg.register_best_model(registry).select("spec_id"), F.col("model_id") == F.col("spec_id"), "left_semi")
    missing = specs.where(~F.col("model_id").isin(list(paths))).select("model_id", F.localtimestamp().alias("run_at"))
    missing.write.mode("append").parquet(f"{root}/without_model")
    clean: dict[str, DataFrame] = {}
    newest = []
    for spec in specs.where(F.col("model_id").isin(list(paths))).orderBy("model_id").collect():
        interval = spec.hindsight_interval
        if interval not in clean:
            clean[interval] = stored(drop_incomplete(resample_mean(bars, interval)), "live-clean")
        panel = aligned_panel(clean[interval], sorted({*spec.targets, *spec.inputs}))
        last = stored(specifications.panel_rows(panel, spec).orderBy(F.desc("ts")).limit(1), "live-newest")
        positions = len(set(spec.targets)) * (1 if spec.sell_threshold is None else 2) + 1
        scored = specifications.score_positions(last, positions, paths[spec.model_id])
        newest.append(scored.select(F.lit(spec.model_id).alias("spec_id"), "ts", "scores"))
    if not newest:
        return spark.createDataFrame([], "spec_id int, ts timestamp_ntz, scores array<double>, symbol string, side string")
    return recommended(reduce(DataFrame.unionByName, newest), registry)


def build_training_set(spark: SparkSession, folder: str, target: str = "ZYXT", family: str = "regression") -> DataFrame:
    """Raw bars to split, scaled, labelled sequence examples, regression or classification labels."""
    bars = clean_bars(spark, folder)
    ex = regression_examples(bars, target) if family == "regression" else class_examples(bars, target, sell=0.02)
    scaled = scaled_features(ex, fit_scaler(ex.where(F.col("split") == "training")))
    label_cols = ["y"] if family == "regression" else ["label"]
    return scaled.select("symbol", "ts", "split", "x", *label_cols)


def smote(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Synthetic minority rows per symbol from z-scored clean bars labelled long or none."""
    from candlewick.models.smote import smote as oversample
    from candlewick.operators import labels, scaling

    bars = clean_bars(spark, folder)
    z = scaling.zscore(bars)
    lab = labels.threshold_labels(bars, 48, 0.02, None).select("symbol", "ts", "label")
    vec = F.filter(F.array("z_open", "z_high", "z_low", "z_close", "z_volume"), lambda c: c.isNotNull())
    examples = z.join(lab, ["symbol", "ts"]).select("symbol", "ts", vec.alias("v"), "label")
    return oversample(examples, k, seed)


def bulk_experiments(
    spark: SparkSession,
    folder: str,
    foresights: tuple[int, ...] = (12, 24, 48),
    buys: tuple[float, ...] = (0.005, 0.01, 0.02),
    root: str | None = None,
) -> DataFrame:
    """A model of long signals for every symbol, horizon and buy threshold, and how well each does on unseen bars.

    Models are saved under ``root``/models, all scored examples under ``root``/scores.
    """
    bars = stored(clean_bars(spark, folder), "clean-bars")
    scores = experiments.run_experiments(bars, root or new_run_dir(spark, "experiments"), list(foresights), list(buys))
    return experiments.compare_experiments(scores, bars.select("symbol").distinct(), list(foresights), list(buys))
