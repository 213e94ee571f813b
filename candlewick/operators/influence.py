"""How closely the rises of one symbol go with the later long signals of another.

Every symbol is compared with every other, so times aren't joined one by one.
64 half hours of a symbol are the bits of one number, and pairs are counted
on those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timeparse import second_of_day
from candlewick.operators.horizon import series_window
from candlewick.operators.labels import threshold_labels
from candlewick.operators.sequences import chrono_split
from candlewick.session import stored

#: Half hours whose flags share a number.
BITS = 64

#: Additional empty blocks in which each pair of symbols meets once, so that pairs without a common time count, too.
MEETINGS = 32


def flag_blocks(rows: DataFrame, flag: Column, name: str) -> DataFrame:
    """Per symbol and block of half hours: at which times it has a row, and at which ``flag`` holds, as bits."""
    half_hour = F.date_diff(F.to_date("ts"), F.lit(dt.date(1970, 1, 1))).cast("long") * 48 + F.floor(second_of_day(F.col("ts")) / 1800)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(half_hour, F.lit(BITS)).cast("int"))
    return rows.groupBy(F.col("symbol").alias(name), F.floor(half_hour / BITS).alias("block")).agg(
        F.bit_or(bit).alias(f"{name}_times"),
        F.coalesce(F.bit_or(F.when(flag, bit)), F.lit(0)).cast("long").alias(f"{name}_flags"),
    )


def without_flags(symbols: DataFrame, block: Column, name: str) -> DataFrame:
    """Symbols in additional blocks, as ``flag_blocks`` returns them, without any time."""
    nothing = [F.lit(0).cast("long").alias(f"{name}_{part}") for part in ("times", "flags")]
    return symbols.select(F.col("symbol").alias(name), block.alias("block"), *nothing)


def input_ranking(bars: DataFrame, h: int = 48, buy: float = 0.02) -> DataFrame:
    """All symbols ranked for each target by how their recent rises go with its later long signals.

    ``bars`` are clean half-hour bars.  A target's times are those whose label,
    ``h`` bars ahead, lies within its training rows; it is long there if the
    close rises by more than ``buy``.  A candidate rises if its close did so over
    its last ``h`` bars.  ``correlation`` is Pearson's over the common times, and
    null if either side never changes.
    """
    bars = stored(bars, "ranked-bars")
    split = chrono_split(bars.select("symbol", "ts"))
    ahead = F.lead("split", h).over(series_window())
    known = split.withColumn("ahead", ahead).where("split = 'training' and ahead = 'training'")
    labels = threshold_labels(bars, h, buy).join(known.select("symbol", "ts"), ["symbol", "ts"])
    ratio = F.try_divide("close", F.lag("close", h).over(series_window()))
    changes = bars.select("symbol", "ts", ratio.alias("ratio")).where("ratio is not null")

    symbols = bars.select("symbol").distinct()
    everywhere = F.explode(F.sequence(F.lit(-MEETINGS).cast("long"), F.lit(-1).cast("long")))
    somewhere = F.pmod(F.xxhash64("symbol"), F.lit(MEETINGS)) - MEETINGS
    targets = flag_blocks(labels, F.col("label") == "long", "target")
    candidates = flag_blocks(changes, F.col("ratio") > 1 + buy, "candidate")
    pairs = targets.unionByName(without_flags(symbols, everywhere, "target")).join(
        candidates.unionByName(without_flags(symbols, somewhere, "candidate")), "block"
    )

    def common(left: str, right: str) -> Column:
        return F.sum(F.bit_count(F.col(left).bitwiseAND(F.col(right)))).cast("long")

    counts = pairs.groupBy("target", "candidate").agg(
        common("target_times", "candidate_times").alias("rows"),
        common("target_flags", "candidate_times").alias("longs"),
        common("target_times", "candidate_flags").alias("rises"),
        common("target_flags", "candidate_flags").alias("both"),
    )
    spread = F.sqrt(F.col("longs") * (F.col("rows") - F.col("longs")).cast("double")) * F.sqrt(
        F.col("rises") * (F.col("rows") - F.col("rises")).cast("double")
    )
    correlation = F.try_divide(F.col("rows") * F.col("both") - F.col("longs") * F.col("rises"), spread)
    closest = Window.partitionBy("target").orderBy(F.abs("correlation").desc_nulls_last(), "candidate")
    return counts.withColumn("correlation", F.round(correlation, 6)).withColumn(
        "rank", F.row_number().over(closest).cast("long")
    )
