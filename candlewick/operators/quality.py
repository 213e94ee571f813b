"""Validation, completeness and duplicate handling for bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timeparse import parse_bar_time
from candlewick.schema import BAR_COLUMNS, PRICE_FIELDS


def is_finite(c: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def quarantine_reason(ts_text: Column) -> Column:
    """The first failing check of a delivered bar row, or null if it passes.

    In order: an unparseable time, a missing or non-finite price, a price of
    zero or less, and a low above the high.  Volume is not checked.
    """
    prices = [F.col(c) for c in PRICE_FIELDS]
    missing = F.lit(False)
    nonpositive = F.lit(False)
    for p in prices:
        missing = missing | ~is_finite(p)
        nonpositive = nonpositive | (p <= 0)
    return (
        F.when(parse_bar_time(ts_text).isNull(), "bad_time")
        .when(missing, "missing_price")
        .when(nonpositive, "nonpositive_price")
        .when(F.col("low") > F.col("high"), "bad_range")
    )


def split_quarantine(delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered rows into (passing rows, failing rows with a reason)."""
    checked = delivered.withColumn("reason", quarantine_reason(F.col("ts")))
    bad = checked.where(F.col("reason").isNotNull())
    good = checked.where(F.col("reason").isNull()).drop("reason")
    return good, bad


def drop_incomplete(bars: DataFrame, key: str | list[str] = "symbol") -> DataFrame:
    """Drop bars with a missing or non-finite field, infinity counting as missing.

    Volume counts only for symbols that have it: a symbol whose volume is
    null in every bar keeps its bars.  The flag is a window over the symbol's
    bars, whose number the calendar bounds, and the partitioning serves the
    per-symbol windows that follow.
    """
    keys = [key] if isinstance(key, str) else key
    has_volume = F.max(F.col("volume").isNotNull().cast("int")).over(Window.partitionBy(*keys))
    complete = F.lit(True)
    for f in PRICE_FIELDS:
        complete = complete & is_finite(F.col(f))
    complete = complete & ((F.col("_has_volume") == 0) | is_finite(F.col("volume")))
    return (
        bars.withColumn("_has_volume", has_volume)
        .where(complete)
        .drop("_has_volume")
    )


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """One row per set of rows equal in every bar field, with the copy count.

    Grouping treats null as equal to null and NaN as equal to NaN; two rows
    at one time that differ in any value stay apart.
    """
    return bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


