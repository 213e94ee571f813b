"""Which bars a prediction read were still delivered or corrected after it was logged.

A prediction may read a thousand bars, and each may have many delivered rows,
so predictions are never joined with bars or rows one by one.  Each window is
cut into a few blocks of 1, 2, 4, ... bars, and within a block one running
count over arrival times answers all predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timeparse import bucket_start, interval_seconds_col
from candlewick.session import stored

SERIES = ["symbol", "interval"]


def levels(bars: Column) -> Column:
    """The powers of two that fit into a number of bars, as exponents from 0."""
    return F.sequence(F.lit(0), F.floor(F.log2(bars)).cast("int"))


def covering_blocks(first: Column, last: Column, bars: Column) -> Column:
    """The fewest aligned blocks (level, block) that make up the bars from ``first`` to ``last``.

    Block b of level k holds the bars from b * 2^k on.  At most two blocks of a level are needed.
    """

    def of_level(level: Column) -> Column:
        size = F.pow(F.lit(2.0), level)
        begin, end = F.ceil(first / size), F.floor((last + 1) / size)
        left = F.when((begin < end) & (begin % 2 == 1), F.struct(level.alias("level"), begin.alias("block")))
        right = F.when((begin < end) & (end % 2 == 1), F.struct(level.alias("level"), (end - 1).alias("block")))
        return F.array_compact(F.array(left, right))

    return F.flatten(F.transform(levels(bars), of_level))


def input_windows(predictions: DataFrame, registry: DataFrame, series: DataFrame) -> DataFrame:
    """For each prediction and input symbol, the numbers of the ``first`` and ``last`` bar that it read.

    Both are null if the symbol has no bar by then.  The last bar is looked up
    once per distinct time, of which a calendar has few.
    """
    inputs = registry.select(
        "model_id", "hindsight", F.col("hindsight_interval").alias("interval"),
        F.explode(F.array_distinct("inputs")).alias("symbol"),
    )
    asked = predictions.select("pred_id", "model_id", "ts", "logged_at").distinct().join(inputs, "model_id")
    moments = asked.select(*SERIES, "ts", F.lit(None).cast("int").alias("rn")).distinct()
    so_far = Window.partitionBy(*SERIES).orderBy("ts", F.col("rn").asc_nulls_last())
    both = series.select(*SERIES, "ts", "rn").unionByName(moments)
    newest = both.withColumn("last", F.max("rn").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    newest = newest.where(F.col("rn").isNull()).select(*SERIES, "ts", "last")
    return asked.join(newest, [*SERIES, "ts"], "left").select(
        "pred_id", "model_id", *SERIES, "logged_at", "hindsight", "last",
        F.greatest(F.col("last") - F.col("hindsight") + 1, F.lit(1)).alias("first"),
    ).withColumn("first", F.when(F.col("last").isNotNull(), F.col("first")))


def late_arrivals(bars: DataFrame, series: DataFrame, windows: DataFrame) -> DataFrame:
    """Arrivals of each bar that some prediction may have missed, with the number of delivered rows.

    Rows that came before the first prediction reading their bar, or a later
    one, was logged can't be late for any and go first.  ``bars`` is 1 at a
    bar's latest arrival, else 0.
    """
    logged = windows.groupBy(*SERIES, F.col("last").alias("rn")).agg(F.min("logged_at").alias("logged_at"))
    onwards = Window.partitionBy(*SERIES).orderBy(F.desc("rn")).rowsBetween(Window.unboundedPreceding, 0)
    read = series.select(*SERIES, "ts", "rn").join(logged, [*SERIES, "rn"], "left")
    read = read.withColumn("earliest", F.min("logged_at").over(onwards)).where(F.col("earliest").isNotNull())
    intervals = windows.select(*SERIES).distinct().withColumn("seconds", interval_seconds_col(F.col("interval")))
    delivered = bars.select("symbol", "ts", "received_at").join(intervals, "symbol")
    delivered = delivered.withColumn("ts", bucket_start(F.col("ts"), F.col("seconds")))
    late = delivered.join(read, [*SERIES, "ts"]).where(F.col("received_at") > F.col("earliest"))
    late = late.groupBy(*SERIES, "rn", "received_at").agg(F.count(F.lit(1)).alias("rows"))
    latest = F.max("received_at").over(Window.partitionBy(*SERIES, "rn"))
    return late.withColumn("bars", (F.col("received_at") == latest).cast("long"))


def late_inputs(predictions: DataFrame, registry: DataFrame, bars: DataFrame, series: DataFrame) -> DataFrame:
    """Per prediction and input symbol: bars read, those with late rows, and late rows.

    A prediction reads the newest ``hindsight`` bars of ``series`` (symbol,
    interval, ts, rn from 1) up to its time.  A delivered row of ``bars`` is
    late if it was received after the prediction was logged.  Repeated log rows
    count once; predictions of unregistered models are left out.
    """
    series = stored(series.select(*SERIES, "ts", "rn"), "input-series")
    windows = stored(input_windows(predictions, registry, series), "input-windows")
    longest = windows.groupBy(*SERIES).agg(F.max("hindsight").alias("longest"))

    late = late_arrivals(bars, series, windows).join(longest, SERIES)
    late = late.withColumn("level", F.explode(levels(F.col("longest"))))
    block = F.floor(F.col("rn") / F.pow(F.lit(2.0), "level"))
    arrivals = late.select(*SERIES, "level", block.alias("block"), F.col("received_at").alias("at"), "rows", "bars")

    pieces = F.inline(covering_blocks(F.col("first"), F.col("last"), F.col("hindsight")))
    asked = windows.where(F.col("last").isNotNull()).select("pred_id", "model_id", *SERIES, F.col("logged_at").alias("at"), pieces)
    # Latest first; at equal times predictions come before arrivals, which aren't late for them.
    after = Window.partitionBy(*SERIES, "level", "block").orderBy(F.desc("at"), F.col("pred_id").asc_nulls_last())
    after = after.rowsBetween(Window.unboundedPreceding, 0)
    counted = asked.unionByName(arrivals, allowMissingColumns=True).select(
        "pred_id", "model_id", "symbol", F.lit(0).alias("bars"),
        F.coalesce(F.sum("bars").over(after), F.lit(0)).alias("late_bars"),
        F.coalesce(F.sum("rows").over(after), F.lit(0)).alias("late_rows"),
    ).where(F.col("pred_id").isNotNull())

    read = F.coalesce(F.col("last") - F.col("first") + 1, F.lit(0))
    all_ = windows.select(
        "pred_id", "model_id", "symbol", read.alias("bars"), F.lit(0).alias("late_bars"), F.lit(0).alias("late_rows")
    )
    return all_.unionByName(counted).groupBy("pred_id", "model_id", "symbol").agg(
        *[F.sum(name).cast("long").alias(name) for name in ("bars", "late_bars", "late_rows")]
    )
