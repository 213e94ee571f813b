"""Logged model scores turned into named positions, recommendations and trades.

A score vector holds, for each of the model's targets in sorted order, a long
score and (when the model has a sell threshold) a short score, then a last
``none`` score.  The registry is a fixed, small table, so it is broadcast.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.arrays import argmax

COST = 0.00015
STAKE = 200.0
START_CAPITAL = 1000.0


def model_layout(registry: DataFrame) -> DataFrame:
    """Per model: sides per target, expected score length and sorted targets."""
    sides = F.when(F.col("sell_threshold").isNull(), 1).otherwise(2)
    return registry.select(
        "model_id", "foresight", "hindsight", "buy_threshold", "sell_threshold",
        "hindsight_interval",
        sides.alias("sides"),
        (F.col("n_target_tickers") * sides + 1).alias("n_scores"),
        F.array_sort("targets").alias("sorted_targets"),
    )


def prediction_rows(predictions: DataFrame, registry: DataFrame) -> DataFrame:
    """Logged predictions with scores of the length their model expects.

    Repeated log rows (same ``pred_id``) count once; rows with null scores or
    an unregistered model are dropped.
    """
    layout = F.broadcast(model_layout(registry))
    return (
        predictions.where(F.col("scores").isNotNull())
        .dropDuplicates(["pred_id"])
        .join(layout, "model_id")
        .where(F.size("scores") == F.col("n_scores"))
    )


def position_name(pos, n_scores, sides, targets):
    """(symbol, side) of a 0-based score position."""
    is_none = pos == n_scores - 1
    symbol = F.when(~is_none, F.element_at(targets, (F.floor(pos / sides) + 1).cast("int")))
    side = (
        F.when(is_none, "none")
        .when((sides == 2) & (pos % 2 == 1), "short")
        .otherwise("long")
    )
    return symbol, side


def label_scores(rows: DataFrame) -> DataFrame:
    """One row per prediction and score position with its symbol and side."""
    exploded = rows.select(
        "pred_id", "model_id", "ts", "n_scores", "sides", "sorted_targets",
        F.posexplode("scores").alias("pos", "score"),
    )
    symbol, side = position_name(F.col("pos"), F.col("n_scores"), F.col("sides"), F.col("sorted_targets"))
    return exploded.select(
        "pred_id", F.col("pos").cast("int").alias("pos"), "model_id", "ts",
        symbol.alias("symbol"), side.alias("side"), "score",
    )


def argmax_scores(predictions: DataFrame) -> DataFrame:
    """Position and value of each score vector's first maximum (NaN is maximal)."""
    rows = predictions.where(F.col("scores").isNotNull() & (F.size("scores") > 0)).dropDuplicates(["pred_id"])
    pos = argmax(F.col("scores"))
    return rows.select("pred_id", pos.alias("pos")).join(
        rows.select("pred_id", "scores"), "pred_id"
    ).select("pred_id", "pos", F.element_at("scores", F.col("pos") + 1).alias("max_score"))


def _top(rows: DataFrame) -> DataFrame:
    pos = argmax(F.col("scores"))
    symbol, side = position_name(pos, F.col("n_scores"), F.col("sides"), F.col("sorted_targets"))
    return rows.select(
        "*", pos.alias("_pos"), F.array_max("scores").alias("_max"),
        symbol.alias("_symbol"), side.alias("_side"),
    )


def recommend(rows: DataFrame) -> DataFrame:
    """First top-scoring symbol and side, or no position when ``none`` ties the top."""
    top = _top(rows)
    no_position = F.element_at("scores", -1) == F.col("_max")
    return top.select(
        "pred_id", "model_id", "ts",
        F.when(~no_position, F.col("_symbol")).alias("symbol"),
        F.when(no_position, F.lit("none")).otherwise(F.col("_side")).alias("side"),
        F.col("_max").alias("score"),
    )


def confident_signals(rows: DataFrame, threshold: float = 0.99) -> DataFrame:
    """The top class when its score is strictly above ``threshold``, else ``none``."""
    top = _top(rows)
    sure = F.col("_max") > F.lit(threshold)
    return top.select(
        "pred_id", "model_id", "ts",
        F.when(sure, F.col("_symbol")).alias("symbol"),
        F.when(sure, F.col("_side")).otherwise(F.lit("none")).alias("side"),
        "foresight", "hindsight_interval",
    )


def number_rows(signals: DataFrame) -> DataFrame:
    """Number each model's prediction rows in time order (ties by ``pred_id``).

    A model logs at most one prediction per bar, so a model's rows are
    bounded by its bar calendar.
    """
    w = Window.partitionBy("model_id").orderBy("ts", "pred_id")
    return signals.withColumn("row", F.row_number().over(w).cast("bigint") - 1)


_COOLDOWN_SCHEMA = T.StructType([
    T.StructField("model_id", T.IntegerType()),
    T.StructField("row", T.LongType()),
])


def _accept(group: pd.DataFrame) -> pd.DataFrame:
    rows = group["row"].to_numpy()
    quiet = float(group["foresight"].iloc[0]) / 4.0
    keep = []
    last = None
    for r in rows:
        if last is None or r > last + quiet:
            keep.append(r)
            last = r
    return pd.DataFrame({"model_id": group["model_id"].iloc[0], "row": keep})


def signal_cooldown(numbered: DataFrame) -> DataFrame:
    """Accepted signals: after accepting row i, signals up to row i + foresight / 4 are ignored.

    Acceptance depends on earlier acceptances, so it is a sequential scan,
    but only over signal rows, and only within a run of signals whose gaps
    never exceed the quiet period: a signal after a longer gap is always
    accepted, so each run is scanned independently (``applyInPandas`` per
    model and run, with the run ids from a running sum).
    """
    sig = numbered.where(F.col("side") != "none")
    w = Window.partitionBy("model_id").orderBy("row")
    gap = F.col("row") - F.lag("row").over(w)
    starts = sig.withColumn(
        "_start", F.when(gap.isNull() | (gap > F.col("foresight") / 4.0), 1).otherwise(0)
    ).withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    accepted = (
        starts.select("model_id", "_run", "row", "foresight")
        .groupBy("model_id", "_run")
        .applyInPandas(lambda g: _accept(g.sort_values("row")), _COOLDOWN_SCHEMA)
    )
    return sig.join(accepted, ["model_id", "row"]).select(
        "model_id", "row", "pred_id", "ts", "symbol", "side"
    )


def price_signals(signals: DataFrame, series: DataFrame) -> DataFrame:
    """Price long signals at the bar's close and the close ``foresight`` rows later.

    ``series`` holds ``(symbol, interval, rn, ts, close)``: each symbol's
    clean bars at each interval, numbered in time order.  Both lookups are
    equi-joins on ``(symbol, interval, ...)``.
    """
    longs = signals.where(F.col("side") == "long")
    now = series.select("symbol", "interval", "ts", "rn", F.col("close").alias("price"))
    later = series.select("symbol", "interval", F.col("rn").alias("_rn2"), F.col("close").alias("target"))
    entry = F.col("price") * F.lit(1 + COST)
    exit_ = F.col("target") * F.lit(1 - COST)
    return (
        longs.withColumnRenamed("hindsight_interval", "interval")
        .join(now, ["symbol", "interval", "ts"])
        .withColumn("_rn2", F.col("rn") + F.col("foresight"))
        .join(later, ["symbol", "interval", "_rn2"])
        .select(
            "pred_id", "model_id", "ts", "symbol", "price", "target",
            (F.try_divide(exit_ - entry, entry) * F.lit(STAKE)).alias("profit"),
        )
    )


def cumulative_pnl(numbered: DataFrame, trades: DataFrame) -> DataFrame:
    """Capital before each prediction row, from 1000, up to the first negative balance."""
    rows = numbered.select("model_id", "row", "ts", "pred_id").join(
        trades.select("pred_id", F.col("profit").alias("_p")), "pred_id", "left"
    )
    w = Window.partitionBy("model_id").orderBy("row")
    before = F.sum(F.coalesce("_p", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, -1))
    with_cap = rows.select(
        "model_id", "row", "ts",
        (F.lit(START_CAPITAL) + F.coalesce(before, F.lit(0.0))).alias("capital"),
        F.coalesce("_p", F.lit(0.0)).alias("trade_profit"),
        F.col("_p").isNotNull().alias("has_trade"),
    )
    busted = (F.col("capital") + F.col("trade_profit") < 0).cast("int")
    earlier_busts = F.sum(busted).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return with_cap.withColumn("_b", F.coalesce(earlier_busts, F.lit(0))).where(F.col("_b") == 0).drop("_b")


def pnl_summary(pnl: DataFrame) -> DataFrame:
    """Final capital, profit, trades, win rate and drawdown from the starting capital."""
    last = F.max_by(F.col("capital") + F.col("trade_profit"), F.col("row"))
    agg = pnl.groupBy("model_id").agg(
        last.alias("final"),
        F.count_if("has_trade").alias("trades"),
        F.count_if(F.col("has_trade") & (F.col("trade_profit") > 0)).alias("wins"),
        F.min("capital").alias("_low"),
    )
    return agg.select(
        "model_id", "final",
        (F.col("final") - START_CAPITAL).alias("profit"),
        ((F.col("final") - START_CAPITAL) / START_CAPITAL * 100).alias("return_pct"),
        "trades", "wins",
        F.when(F.col("trades") > 0, F.col("wins") / F.col("trades")).alias("win_rate"),
        ((START_CAPITAL - F.col("_low")) * 100 / START_CAPITAL).alias("max_drawdown_pct"),
        (F.col("final") < 0).alias("bust"),
    )


def top_signals(named: DataFrame, k: int = 20) -> DataFrame:
    """Up to ``k`` best-scored signals per model, symbol and side, at least 3 bars apart from the next.

    ``bar`` is the rank of the time among the model's distinct prediction
    times.  A row is kept only when the next row in score order exists and
    lies more than two bars away.
    """
    bars = (
        named.select("model_id", "ts").distinct()
        .withColumn("bar", F.row_number().over(Window.partitionBy("model_id").orderBy("ts")) - 1)
    )
    sig = named.where(F.col("side").isin("long", "short")).join(bars, ["model_id", "ts"])
    order = Window.partitionBy("model_id", "symbol", "side").orderBy(F.desc("score"), "ts")
    nxt = F.lead("bar").over(order)
    kept = sig.withColumn("_next", nxt).where(
        F.col("_next").isNotNull() & (F.abs(F.col("_next") - F.col("bar")) > 2)
    )
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "model_id", "symbol", "side", "rank", "pred_id", "ts", "score"
    )
