"""Many small models fitted side by side, one for each symbol and setting.

All models are logistic regressions that take their steps together: one pass
over the examples adds up the gradient of every model, whatever their number.
Each step divides it by a fixed bound on the curvature, which is added up once,
so the fit gets better with every step and needs no search for a step size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from candlewick.functions.calendar import calendar_columns
from candlewick.operators import sequences
from candlewick.operators.labels import label_from_ratio
from candlewick.operators.ranking import score_counts, separation
from candlewick.session import stored

#: What tells the models apart.
SETTING = ["symbol", "foresight", "buy_threshold"]

#: Pull of the weights towards 0, in examples.
PENALTY = 0.1


def window_features(closes: Column, bars: Column, ts: Column) -> Column:
    """What a model reads of a window: changes to its newest close, that bar's range and level, weekday and minute.

    Closes of 0 or less, and missing values, count as no change.
    """
    last = F.element_at(closes, -1)
    earlier = F.slice(closes, 1, F.size(closes) - 1)
    changes = F.transform(earlier, lambda close: F.when((close > 0) & (last > 0), F.log(last / close)).otherwise(0.0))
    newest = F.element_at(bars, -1)
    spread = F.when(last > 0, (newest[1] - newest[2]) / last)
    calendar = calendar_columns(ts)
    others = [spread, F.when(last > 0, F.log(last)), calendar["weekday"].cast("double"), calendar["minute"].cast("double")]
    return F.concat(changes, F.array(*[F.coalesce(value, F.lit(0.0)) for value in others]))


def experiment_examples(bars: DataFrame, hindsight: int, foresights: list[int]) -> DataFrame:
    """Windows of every symbol with the close ratio of each horizon, divided by time: symbol, foresight, ts, ratio, x, split."""
    time = Window.partitionBy("symbol").orderBy("ts")
    ahead = [
        F.struct(F.lit(h).alias("foresight"), F.try_divide(F.lead("close", h).over(time), F.col("close")).alias("ratio"))
        for h in foresights
    ]
    ratios = bars.select("symbol", "ts", F.array(*ahead).alias("ahead")).select("symbol", "ts", F.inline("ahead"))
    windows = sequences.sequence_windows(bars, hindsight)
    features = windows.select("symbol", "ts", window_features(F.col("closes"), F.col("x"), F.col("ts")).alias("x"))
    examples = ratios.where("ratio is not null").join(features, ["symbol", "ts"])
    return sequences.chrono_split(examples, 0.2, 0.1, ["symbol", "foresight"])


def scaled(examples: DataFrame, size: int) -> DataFrame:
    """Features in deviations from their mean over the training examples of the same symbol and horizon, and a last 1."""
    own = ["symbol", "foresight"]
    training = examples.where("split = 'training'").groupBy(own)
    values = [F.get("x", F.lit(i)) for i in range(size)]
    known = training.agg(F.array(*map(F.avg, values)).alias("means"), F.array(*map(F.stddev_pop, values)).alias("deviations"))

    def scale(value: Column, i: Column) -> Column:
        spread = F.get("deviations", i)
        return F.when(spread > 1e-12, (value - F.get("means", i)) / spread).otherwise(0.0)

    x = F.concat(F.transform("x", scale), F.array(F.lit(1.0)))
    return examples.join(known, own).withColumn("x", x).drop("means", "deviations")


def labelled(examples: DataFrame, buys: list[float]) -> DataFrame:
    """One row per example and buy threshold, with ``long`` as 0 or 1."""
    long = [
        F.struct(F.lit(buy).alias("buy_threshold"), (label_from_ratio(F.col("ratio"), buy, None) == "long").cast("int").alias("long"))
        for buy in buys
    ]
    return examples.withColumn("setting", F.explode(F.array(*long))).select("*", "setting.*").drop("setting")


def probability(x: Column, weights: Column) -> Column:
    products = F.zip_with(x, weights, lambda value, weight: value * weight)
    return 1 / (1 + F.exp(-F.aggregate(products, F.lit(0.0), lambda total, product: total + product)))


@F.pandas_udf(ArrayType(DoubleType()))
def next_weights(curvature: pd.Series, gradient: pd.Series, weights: pd.Series) -> pd.Series:
    """Each model's weights after one step."""
    if not len(weights):
        return weights
    weights, gradient = np.stack(weights), np.stack(gradient)
    size = weights.shape[1]
    bound = np.stack(curvature).reshape(-1, size, size) / 4 + PENALTY * np.eye(size)
    step = np.linalg.solve(bound, (gradient - PENALTY * weights)[:, :, None])[:, :, 0]
    return pd.Series(list(weights + step))


def fit_all(training: DataFrame, size: int, steps: int) -> DataFrame:
    """Weights of one model for each setting in ``training`` (setting, x, long)."""
    x = [F.get("x", F.lit(i)) for i in range(size)]
    products = F.array(*[F.sum(x[min(i, j)] * x[max(i, j)]) for i in range(size) for j in range(size)])
    start = F.array_repeat(F.lit(0.0), size)
    models = stored(training.groupBy(SETTING).agg(products.alias("curvature"), start.alias("weights")), "experiment-models")
    for _ in range(steps):
        missed = F.col("long") - F.col("p")
        judged = training.join(models.select(*SETTING, "weights"), SETTING).withColumn("p", probability(F.col("x"), F.col("weights")))
        gradients = judged.groupBy(SETTING).agg(F.array(*[F.sum(value * missed) for value in x]).alias("gradient"))
        moved = next_weights("curvature", "gradient", "weights").alias("weights")
        models = stored(models.join(gradients, SETTING).select(*SETTING, "curvature", moved), "experiment-models")
    return models.drop("curvature")


def run_experiments(
    bars: DataFrame, path: str, foresights: list[int], buys: list[float], hindsight: int = 8, steps: int = 8
) -> DataFrame:
    """Fit a model of long signals for each symbol, horizon and buy threshold, and score all examples.

    ``bars`` are complete bars.  Models are fitted on each symbol's oldest
    examples.  The weights are saved under ``path``/models and every example's
    ``split``, ``long`` and ``score`` under ``path``/scores.  Returns the scores.
    """
    size = hindsight + 3
    examples = stored(experiment_examples(bars, hindsight, foresights), "experiment-examples")
    examples = stored(scaled(examples, size), "experiment-scaled")
    training = labelled(examples.where("split = 'training'"), buys)
    fit_all(training, size + 1, steps).write.parquet(f"{path}/models")
    spark = bars.sparkSession
    scored = labelled(examples, buys).join(spark.read.parquet(f"{path}/models"), SETTING)
    scored = scored.select(*SETTING, "ts", "split", "long", probability(F.col("x"), F.col("weights")).alias("score"))
    scored.repartitionByRange(*SETTING, "ts").write.parquet(f"{path}/scores")
    return spark.read.schema(scored.schema).parquet(f"{path}/scores")


def compare_experiments(scores: DataFrame, symbols: DataFrame, foresights: list[int], buys: list[float]) -> DataFrame:
    """Examples and separation per setting and split, with each symbol's best setting by validation.

    Every one of ``symbols`` has a row for each setting, also without examples.
    """
    splits = ["training", "validation", "test"]
    counts = score_counts(scores, [*SETTING, "split"], "score", F.col("long") == 1)
    areas = separation(counts, [*SETTING, "split"])
    sizes = counts.groupBy(*SETTING, "split").agg(F.first("all_positives").alias("p"), F.first("all_others").alias("o"))
    parts = areas.join(sizes, [*SETTING, "split"])
    of = {split: F.col("split") == split for split in splits}
    wide = parts.groupBy(SETTING).agg(
        *[F.sum(F.when(own, F.col("p") + F.col("o"))).alias(f"{split}_rows") for split, own in of.items()],
        F.sum(F.when(of["training"], F.col("p"))).alias("train_longs"),
        *[F.max(F.when(own, F.col("auc"))).alias(f"{split}_auc") for split, own in of.items()],
    )
    grid = [F.struct(F.lit(h).alias("foresight"), F.lit(buy).alias("buy_threshold")) for h in foresights for buy in buys]
    whole = symbols.select("symbol", F.explode(F.array(*grid)).alias("setting")).select("symbol", "setting.*")
    order = Window.partitionBy("symbol").orderBy(F.desc_nulls_last("validation_auc"), "foresight", "buy_threshold")
    best = (F.row_number().over(order) == 1) & F.col("validation_auc").isNotNull()
    return whole.join(wide, SETTING, "left").fillna(0, [*[f"{split}_rows" for split in splits], "train_longs"]).select(
        *SETTING,
        F.col("training_rows").alias("train_rows"), "validation_rows", "test_rows", "train_longs",
        F.col("training_auc").alias("train_auc"), "validation_auc", "test_auc", best.alias("best"),
    )
