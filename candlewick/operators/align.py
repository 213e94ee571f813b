"""Alignment of several symbols on a shared time grid, in long and wide form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.schema import BAR_FIELDS


#: The instrument that trades at all hours.
ROUND_THE_CLOCK = "ZYXT"


def align_inner(bars: DataFrame, symbols: list[str]) -> DataFrame:
    """Bars of ``symbols`` at the times every one of them has.

    A window partitioned by time counts the symbols present; each time holds
    at most ``len(symbols)`` rows, so the partitions stay small.
    """
    wanted = sorted(set(symbols))
    own = bars.where(F.col("symbol").isin(wanted))
    present = F.count(F.lit(1)).over(Window.partitionBy("ts"))
    return (
        own.withColumn("_present", present)
        .where(F.col("_present") == len(wanted))
        .drop("_present")
    )


def align_outer_ffill(bars: DataFrame, symbols: list[str]) -> DataFrame:
    """Every symbol at every time any of them has, carrying its last bar forward.

    The grid is the distinct times of ``symbols`` expanded by a generator over
    the literal symbol list (no join).  A symbol's missing times take its
    latest earlier bar whole (an as-of match) and are flagged ``filled``;
    before its first bar every value is null.
    """
    wanted = sorted(set(symbols))
    own = bars.where(F.col("symbol").isin(wanted))
    grid = (
        own.select("ts").distinct()
        .select("ts", F.explode(F.array(*[F.lit(s) for s in wanted])).alias("symbol"))
    )
    joined = grid.join(
        own.select("symbol", "ts", F.struct(*BAR_FIELDS).alias("_bar")),
        ["symbol", "ts"],
        "left",
    )
    frame = Window.partitionBy("symbol").orderBy("ts").rowsBetween(
        Window.unboundedPreceding, 0
    )
    carried = F.last("_bar", ignorenulls=True).over(frame)
    return joined.select(
        "symbol", "ts",
        F.col("_bar").isNull().alias("filled"),
        carried.alias("_carried"),
    ).select(
        "symbol", "ts", *[F.col(f"_carried.{f}").alias(f) for f in BAR_FIELDS], "filled"
    )


def aligned_panel(bars: DataFrame, symbols: list[str]) -> DataFrame:
    """The shared times of ``symbols``, each with a bar of every symbol.

    With the round-the-clock instrument among them these are all times from
    which on every symbol has a bar, carried forward; else the common times.
    """
    if ROUND_THE_CLOCK in symbols:
        bars = align_outer_ffill(bars, symbols).where("close is not null").drop("filled")
    return align_inner(bars, symbols)


def pivot_panel(aligned: DataFrame, symbols: list[str]) -> DataFrame:
    """One row per time, one column ``<symbol>_<field>`` per symbol and field."""
    wide = (
        aligned.groupBy("ts")
        .pivot("symbol", list(symbols))
        .agg(*[F.first(f).alias(f) for f in BAR_FIELDS])
    )
    return wide.select(
        "ts", *[F.col(f"{s}_{f}") for s in symbols for f in BAR_FIELDS]
    )
