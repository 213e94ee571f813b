"""How well scores separate two classes, from counts per distinct score.

Running counts go in two levels: over ranges of scores, then within each
range.  So no task needs all scores of a model, however many were logged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges between 0 and 1; scores beyond fall into the first and last one.
RANGES = 1024


def score_counts(rows: DataFrame, by: list[str], score: str, positive: Column) -> DataFrame:
    """One row for each distinct ``score`` of each group in ``by``.

    ``positives`` and ``others`` count rows at the score, ``positives_above``
    and ``others_above`` those with higher ones, and ``all_positives`` and
    ``all_others`` the whole group.  A null score is lowest.
    """
    counts = rows.groupBy(*by, score).agg(
        F.count_if(positive).alias("positives"), F.count_if(~positive).alias("others")
    )
    place = F.least(F.greatest(F.floor(F.col(score) * RANGES).cast("double"), F.lit(0.0)), F.lit(RANGES - 1.0))
    counts = counts.withColumn("_range", F.when(F.col(score).isNull(), -1).otherwise(place).cast("int"))
    ranges = counts.groupBy(*by, "_range").agg(F.sum("positives").alias("_p"), F.sum("others").alias("_o"))
    higher = Window.partitionBy(*by).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*by)
    ranges = ranges.select(
        *by, "_range",
        F.coalesce(F.sum("_p").over(higher), F.lit(0)).alias("_p_above"),
        F.coalesce(F.sum("_o").over(higher), F.lit(0)).alias("_o_above"),
        F.sum("_p").over(group).alias("all_positives"),
        F.sum("_o").over(group).alias("all_others"),
    )
    within = Window.partitionBy(*by, "_range").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    return counts.join(ranges, [*by, "_range"]).select(
        *by, score, "positives", "others",
        (F.col("_p_above") + F.coalesce(F.sum("positives").over(within), F.lit(0))).alias("positives_above"),
        (F.col("_o_above") + F.coalesce(F.sum("others").over(within), F.lit(0))).alias("others_above"),
        "all_positives", "all_others",
    )


def separation(counts: DataFrame, by: list[str]) -> DataFrame:
    """``auc`` of each group: how often a random positive outscores a random other, ties counting half.

    It is null unless a group has both.
    """
    won = F.sum(F.col("others") * (2 * F.col("positives_above") + F.col("positives")))
    pairs = F.first("all_positives") * F.first("all_others")
    return counts.groupBy(*by).agg(F.try_divide(won.cast("double"), 2 * pairs).alias("auc"))
