"""Fixed-interval resampling of minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.timeparse import bucket_start, interval_seconds
from candlewick.schema import BAR_FIELDS


def mean_ignoring_nan(column: str):
    """Mean over values that are neither null nor NaN; infinity propagates."""
    c = F.col(column)
    return F.avg(F.when(~F.isnan(c), c))


def resample_mean(bars: DataFrame, interval: str = "30T", key: str = "symbol") -> DataFrame:
    """Average bars into buckets of ``interval`` labelled by their start.

    Every field is averaged, high and low included.  Buckets are counted from
    midnight, so the interval must divide a day.  Empty buckets produce no
    row.  The aggregate is partial before the shuffle, so a symbol that holds
    a large share of the rows is combined map-side bucket by bucket.
    """
    seconds = interval_seconds(interval)
    return (
        bars.withColumn("ts", bucket_start(F.col("ts"), seconds))
        .groupBy(key, "ts")
        .agg(*[mean_ignoring_nan(f).alias(f) for f in BAR_FIELDS])
    )
