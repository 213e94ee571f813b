"""Time filters, coverage reports and per-symbol selections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.calendar import close_of_day, last_market_open


def naive_time(moment: dt.datetime) -> Column:
    """A literal wall-clock time, the same under every time zone of the driver."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def filter_year(bars: DataFrame, cutoff: int = 2000) -> DataFrame:
    """Keep bars in calendar years strictly after ``cutoff``."""
    return bars.where(F.col("ts") >= naive_time(dt.datetime(cutoff + 1, 1, 1)))


def clip_range(
    bars: DataFrame,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Keep bars with ``start <= ts <= end``.

    A missing bound defaults to the earliest or latest time of the input,
    which by definition removes nothing, so it adds no filter at all.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("ts") >= naive_time(start))
    if end is not None:
        cond = cond & (F.col("ts") <= naive_time(end))
    return bars.where(cond)


def series_coverage(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """First and last time and row count per symbol, plus an all-symbol row."""
    return bars.rollup(key).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("rows"),
    )


def stale_symbols(bars: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Whether each symbol's last stored bar is current as of a moment.

    Current means the last bar reaches 16:00 of ``as_of``'s date or the last
    moment the market was open.  Without ``as_of`` the store's own newest
    time is used.
    """
    last = bars.groupBy("symbol").agg(F.max("ts").alias("last_ts"))
    if as_of is None:
        moment = F.max("last_ts").over(Window.partitionBy())
    else:
        moment = naive_time(as_of)
    return (
        last.withColumn("_as_of", moment)
        .withColumn(
            "current",
            (F.col("last_ts") >= close_of_day(F.col("_as_of")))
            | (F.col("last_ts") >= last_market_open(F.col("_as_of"))),
        )
        .select("symbol", "last_ts", "current")
    )


def tail_bars(bars: DataFrame, n: int = 5) -> DataFrame:
    """The newest ``n`` rows of each symbol, newest first as ``pos`` 1.

    Ties on time go to the later arrival.  Spark applies the limit per
    partition before the shuffle, so only ``n`` rows per symbol and task
    are exchanged however large a symbol is.
    """
    w = Window.partitionBy("symbol").orderBy(F.desc("ts"), F.desc("received_at"))
    return (
        bars.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= n)
        .select(
            "symbol", F.col("pos").cast("int").alias("pos"), "ts",
            "open", "high", "low", "close", "volume",
        )
    )


def select_universe(registry: DataFrame, bars: DataFrame) -> DataFrame:
    """Distinct symbols each registered model needs, with their stored bar count."""
    needed = registry.select(
        "model_id",
        F.explode(
            F.concat(
                F.transform("targets", lambda s: F.struct(s.alias("symbol"), F.lit(True).alias("t"))),
                F.transform("inputs", lambda s: F.struct(s.alias("symbol"), F.lit(False).alias("t"))),
            )
        ).alias("e"),
    ).groupBy("model_id", F.col("e.symbol").alias("symbol")).agg(
        F.max("e.t").alias("is_target")
    )
    counts = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"))
    return needed.join(counts, "symbol", "left").select(
        "model_id", "symbol", "is_target",
        F.coalesce(F.col("bars"), F.lit(0)).cast("bigint").alias("bars"),
    )
