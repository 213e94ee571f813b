"""Forward-looking labels, their counts, encodings and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.horizon import forward_return, series_window


def label_from_ratio(ratio, buy: float, sell: float | None):
    """``long`` if ratio > 1 + buy, else ``short`` if ratio < 1 - sell, else ``none``.

    The thresholds are compared exactly as written, in double arithmetic, so
    a ratio of exactly 102 / 100 does not clear a 0.02 buy threshold.
    """
    label = F.when(ratio > F.lit(1.0 + buy), "long")
    if sell is not None:
        label = label.when(ratio < F.lit(1.0 - sell), "short")
    return label.otherwise("none")


def threshold_labels(
    bars: DataFrame, h: int = 48, buy: float = 0.02, sell: float | None = None
) -> DataFrame:
    """Label each bar by the close ``h`` bars ahead; rows without a ratio drop."""
    fr = forward_return(bars, h)
    return fr.where(F.col("ratio").isNotNull()).select(
        "symbol", "ts", "ratio", label_from_ratio(F.col("ratio"), buy, sell).alias("label")
    )


def label_counts(labels: DataFrame) -> DataFrame:
    """Examples, longs, shorts and signals per symbol."""
    return labels.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("examples"),
        F.count_if(F.col("label") == "long").alias("longs"),
        F.count_if(F.col("label") == "short").alias("shorts"),
    ).withColumn("signals", F.col("longs") + F.col("shorts"))


def one_hot_labels(labels: DataFrame) -> DataFrame:
    """Dense indicator over the sorted distinct labels of the whole input.

    The category list is a scalar subquery over the distinct labels (a
    handful of values), evaluated once and inlined into the projection.
    """
    cats = labels.select("label").distinct().agg(
        F.array_sort(F.collect_list("label"))
    ).scalar()
    return labels.select("symbol", "ts", "label", cats.alias("_cats")).select(
        "symbol", "ts", "label",
        F.transform("_cats", lambda c: F.when(c == F.col("label"), 1.0).otherwise(0.0)).alias("one_hot"),
    )


def class_weights(labels: DataFrame) -> DataFrame:
    """Weight ``n / (c * n_k)`` per symbol and class present."""
    per = labels.groupBy("symbol", "label").agg(F.count(F.lit(1)).alias("examples"))
    w = Window.partitionBy("symbol")
    return per.select(
        "symbol", "label", "examples",
        (
            F.sum("examples").over(w)
            / (F.count(F.lit(1)).over(w) * F.col("examples"))
        ).cast("double").alias("weight"),
    )


def drop_consecutive_signals(labels: DataFrame) -> DataFrame:
    """Drop a long row whose previous row of the same symbol is also long."""
    prev = F.lag("label").over(series_window())
    return (
        labels.withColumn("_prev", prev)
        .where(~((F.col("label") == "long") & F.coalesce(F.col("_prev") == "long", F.lit(False))))
        .select("symbol", "ts", "label")
    )


def multi_target_labels(
    aligned: DataFrame,
    targets: list[str],
    h: int = 48,
    buy: float = 0.02,
    sell: float | None = 0.02,
) -> DataFrame:
    """Long and short flags per target on aligned times, and a ``none`` flag.

    Offsets count aligned times.  The aligned series is one row per time
    (bounded by the calendar), so its time window needs no key.
    """
    targets = sorted(targets)
    wide = aligned.groupBy("ts").pivot("symbol", targets).agg(F.first("close"))
    w = Window.orderBy("ts")
    cols = []
    flags = []
    for s in targets:
        ratio = F.try_divide(F.lead(F.col(s), h).over(w), F.col(s))
        long_ = F.coalesce((ratio > F.lit(1.0 + buy)).cast("int"), F.lit(0))
        short = (
            F.coalesce((ratio < F.lit(1.0 - sell)).cast("int"), F.lit(0))
            if sell is not None else F.lit(0)
        )
        cols += [long_.alias(f"{s}_long"), short.alias(f"{s}_short")]
        flags += [f"{s}_long", f"{s}_short"]
    out = wide.select("ts", F.lead("ts", h).over(w).alias("_ahead"), *cols).where(
        F.col("_ahead").isNotNull()
    )
    none = (F.greatest(*[F.col(c) for c in flags]) == 0).cast("int")
    return out.select("ts", *flags, none.alias("none"))


def parameter_sweep(
    bars: DataFrame,
    horizons: tuple[int, ...] = (12, 24, 48),
    buys: tuple[float, ...] = (0.005, 0.01, 0.02),
) -> DataFrame:
    """Long-signal frequency per symbol, horizon and buy threshold.

    Each horizon is one ``lead`` column over a single window pass; the
    threshold grid is a literal generator, and the counts are one grouped
    aggregate, so the whole grid costs one shuffle of the clean bars.
    """
    w = series_window()
    ahead = bars.select(
        "symbol", "close", *[F.lead("close", h).over(w).alias(f"_f{h}") for h in horizons]
    )
    ratios = [
        F.struct(
            F.lit(h).alias("foresight"),
            F.try_divide(F.col(f"_f{h}"), F.col("close")).alias("ratio"),
            F.col(f"_f{h}").isNotNull().alias("has"),
        )
        for h in horizons
    ]
    grid = F.array(*[F.lit(b) for b in buys])
    per_h = ahead.select("symbol", F.explode(F.array(*ratios)).alias("r"))
    per_point = per_h.select(
        "symbol", F.col("r.foresight").alias("foresight"), F.col("r.ratio").alias("ratio"),
        F.col("r.has").alias("has"), F.explode(grid).alias("buy_threshold"),
    )
    counts = per_point.groupBy("symbol", "foresight", "buy_threshold").agg(
        F.count_if(F.col("has")).alias("examples"),
        F.count_if(F.col("has") & (F.col("ratio") > F.lit(1.0) + F.col("buy_threshold"))).alias("longs"),
    )
    return counts.select(
        "symbol", F.col("foresight").cast("int").alias("foresight"), "buy_threshold",
        "examples", "longs",
        F.when(F.col("examples") > 0, F.col("longs") / F.col("examples")).alias("long_rate"),
    )
