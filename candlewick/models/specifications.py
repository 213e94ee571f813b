"""One model per registered specification, over the aligned bars of all its symbols.

A model scores every position of its specification: long and, with a sell
threshold, short for each sorted target, then none.  Each position has a
logistic regression of its own over price changes within the last ``hindsight``
rows of the panel.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from candlewick.operators import sequences


def panel_rows(panel: DataFrame, spec: Row) -> DataFrame:
    """Features and flags ``y`` of every panel time with ``hindsight`` rows up to it.

    Features are log changes of each symbol's close over 1, 2, 4, ... rows,
    as far back as ``hindsight`` allows.  ``y`` is null where no row lies
    ``foresight`` ahead or a target's close is 0; so is ``split``.
    """
    targets = sorted(set(spec.targets))
    symbols = sorted({*targets, *spec.inputs})
    wide = panel.groupBy("ts").pivot("symbol", symbols).agg(F.first("close"))
    time = Window.orderBy("ts")
    lags = [1 << power for power in range(max(1, spec.hindsight - 1).bit_length()) if 1 << power < spec.hindsight]

    def change(symbol: str, lag: int):
        now, before = F.col(f"`{symbol}`"), F.lag(f"`{symbol}`", lag).over(time)
        return F.when((now > 0) & (before > 0), F.log(now / before)).otherwise(0.0)

    flags = []
    usable = F.lead("ts", spec.foresight).over(time).isNotNull()
    for symbol in targets:
        close = F.col(f"`{symbol}`")
        ratio = F.try_divide(F.lead(close, spec.foresight).over(time), close)
        flags.append(ratio > 1 + spec.buy_threshold)
        if spec.sell_threshold is not None:
            flags.append(ratio < 1 - spec.sell_threshold)
        usable = usable & (close != 0)
    signals = F.array(*[F.coalesce(flag, F.lit(False)).cast("int") for flag in flags])
    rows = wide.select(
        "ts",
        F.row_number().over(time).alias("number"),
        array_to_vector(F.array(*[change(symbol, lag) for symbol in symbols for lag in lags] or [F.lit(0.0)])).alias("features"),
        F.when(usable, F.concat(signals, F.array((F.array_max(signals) == 0).cast("int")))).alias("y"),
    ).where(F.col("number") >= spec.hindsight)
    known = rows.where("y is not null").select(F.lit("panel").alias("symbol"), "ts")
    splits = sequences.chrono_split(known, 0.2, 0.1).select("ts", "split")
    return rows.join(splits, "ts", "left").select("ts", "split", "y", "features")


def fit_positions(rows: DataFrame, positions: int, path: str) -> None:
    """Fit one regression per position on the training rows and save them under ``path``."""
    training = rows.where(F.col("split") == "training")
    for position in range(positions):
        labelled = training.withColumn("label", F.col("y")[position].cast("double"))
        LogisticRegression(regParam=0.0001, family="binomial").fit(labelled).write().overwrite().save(f"{path}/{position}")


def score_positions(rows: DataFrame, positions: int, path: str) -> DataFrame:
    """Add ``scores``, one from 0 to 1 for each position, by the models saved under ``path``."""
    for position in range(positions):
        model = LogisticRegressionModel.load(f"{path}/{position}")
        model.setProbabilityCol(f"p{position}").setPredictionCol("").setRawPredictionCol("")
        rows = model.transform(rows)
    scores = [F.coalesce(F.get(vector_to_array(f"p{position}"), F.lit(1)), F.lit(0.0)) for position in range(positions)]
    return rows.withColumn("scores", F.array(*scores)).drop(*[f"p{position}" for position in range(positions)])


def accuracy(scored: DataFrame, split: str = "validation") -> float:
    """Share of a split's rows whose best-scored position is flagged; 0 without rows."""
    best = F.array_position("scores", F.array_max("scores")).cast("int") - 1
    hit = scored.where(F.col("split") == split).agg(F.avg(F.get("y", best))).first()[0]
    return float(hit or 0.0)
