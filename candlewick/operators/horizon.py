"""Row-offset window operators over each symbol's clean bar series.

Offsets count rows of a symbol in time order, never elapsed time.  Every
window is partitioned by symbol.  These run on resampled bars, whose length
per symbol is bounded by the calendar (span / interval), not by the volume of
delivered minute rows, so one symbol's series fits one task even when that
symbol delivers a large share of the raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.schema import BAR_FIELDS


def series_window(key: str = "symbol"):
    return Window.partitionBy(key).orderBy("ts")


def forward_extreme(
    bars: DataFrame, h: int = 48, kind: str = "max", key: str = "symbol"
) -> DataFrame:
    """Highest (``max``) or lowest (``min``) close in this row and the next h - 1.

    Only rows whose horizon is complete are kept; the return is
    ``(extreme / close - 1) * 100``, null when the close is 0.
    """
    frame = series_window(key).rowsBetween(0, h - 1)
    agg = F.max if kind == "max" else F.min
    target, ret = (
        ("upper_target", "max_return") if kind == "max" else ("lower_target", "max_drawdown")
    )
    return (
        bars.select(
            key, "ts", "close",
            agg("close").over(frame).alias(target),
            F.count(F.lit(1)).over(frame).alias("_n"),
        )
        .where(F.col("_n") == h)
        .select(
            key, "ts", "close", target,
            ((F.try_divide(F.col(target), F.col("close")) - 1) * 100).alias(ret),
        )
    )


def forward_max_return(bars: DataFrame, h: int = 48, key: str = "symbol") -> DataFrame:
    """Best return available within the next ``h`` bars, on complete horizons."""
    return forward_extreme(bars, h, "max", key)


def forward_drawdown(bars: DataFrame, h: int = 48, key: str = "symbol") -> DataFrame:
    """Worst return reached within the next ``h`` bars, on complete horizons."""
    return forward_extreme(bars, h, "min", key)


def forward_return(bars: DataFrame, h: int = 48, key: str = "symbol") -> DataFrame:
    """The close exactly ``h`` rows ahead and its ratio to this close."""
    future = F.lead("close", h).over(series_window(key))
    return (
        bars.select(key, "ts", "close", future.alias("future_close"))
        .where(F.col("future_close").isNotNull())
        .withColumn("ratio", F.try_divide(F.col("future_close"), F.col("close")))
    )


def bars_per_session(interval: str) -> float:
    """Bars in one 6.5-hour trading session for an interval text."""
    interval = interval.strip()
    if interval.endswith("T") and interval[:-1].isdigit():
        return 390 / int(interval[:-1])
    if interval == "1H":
        return 6.5
    if interval == "3H":
        return 6.5 / 3.5
    return 1.0


def lag_offsets(interval: str, ks: list[int]) -> dict[int, int]:
    """Row offset for each session lag k: ``floor(k * bars_per_session)``."""
    m = bars_per_session(interval)
    return {k: int(math.floor(k * m)) for k in ks}


def lag_features(
    bars: DataFrame,
    interval: str = "30T",
    ks: tuple[int, ...] = (1, 2, 3, 4, 8),
    key: str = "symbol",
) -> DataFrame:
    """Close from ``k`` trading sessions earlier, one column per k, always backward."""
    w = series_window(key)
    cols = [
        F.lag("close", off).over(w).alias(f"close_lag_{k}")
        for k, off in lag_offsets(interval, list(ks)).items()
    ]
    return bars.select(key, "ts", *cols)


def bar_ratio(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Each price and volume over the same field of the symbol's previous bar.

    The first bar, a previous value of 0, or a null on either side gives null.
    """
    w = series_window(key)
    return bars.select(
        key, "ts",
        *[F.try_divide(F.col(f), F.lag(f).over(w)).alias(f) for f in BAR_FIELDS],
    )


def forward_fill(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Replace null or NaN fields with the symbol's latest earlier usable value.

    Leading gaps stay null; infinite values are carried like any other value.
    """
    frame = series_window(key).rowsBetween(Window.unboundedPreceding, 0)
    return bars.select(
        key, "ts",
        *[
            F.last(F.when(~F.isnan(F.col(f)), F.col(f)), ignorenulls=True)
            .over(frame)
            .alias(f)
            for f in BAR_FIELDS
        ],
    )
