"""Training examples: sliding sequences, splits, folds, batches and balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.schema import BAR_FIELDS


def _w(key: str = "symbol"):
    return Window.partitionBy(key).orderBy("ts")


def number_from_newest(rows: DataFrame, key: str | list[str] = "symbol") -> DataFrame:
    """Add ``_n`` (rows of the key) and ``_d`` (0 for the newest row)."""
    return rows.withColumn(
        "_d", (F.row_number().over(Window.partitionBy(key).orderBy(F.desc("ts"))) - 1)
    ).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))


def sequence_windows(
    bars: DataFrame,
    n: int = 8,
    step: int = 1,
    feature_cols: list[str] | None = None,
    key: str = "symbol",
) -> DataFrame:
    """Complete windows of ``n`` rows, each labelled by its newest row.

    Windows end at rows with at least ``n - 1`` older rows whose distance
    ``d`` from the newest row is divisible by ``step``.  ``x`` lists the
    window's feature vectors oldest first (a null element stays null because
    the rows are collected as structs); ``closes`` lists its closes.
    """
    feature_cols = feature_cols or BAR_FIELDS
    frame = _w(key).rowsBetween(-(n - 1), 0)
    vec = F.array(*[F.col(c).cast("double") for c in feature_cols])
    rows = number_from_newest(bars, key).withColumn("_rn", F.row_number().over(_w(key)))
    collected = F.collect_list(
        F.struct(F.col("ts").alias("t"), vec.alias("v"), F.col("close").alias("c"))
    ).over(frame)
    return (
        rows.withColumn("_win", collected)
        .where((F.col("_rn") >= n) & (F.col("_d") % step == 0))
        .select(
            key, "ts",
            F.col("_win")[0]["t"].alias("start_ts"),
            F.transform("_win", lambda e: e["c"]).alias("closes"),
            F.transform("_win", lambda e: e["v"]).alias("x"),
        )
    )


def chrono_split(
    rows: DataFrame, validation: float = 0.2, test: float = 0.1, key: str | list[str] = "symbol"
) -> DataFrame:
    """Add ``split``: newest ``floor(n * test)`` rows are test, up to ``floor(n * (v + t))`` validation."""
    both = validation + test
    numbered = number_from_newest(rows, key)
    split = (
        F.when(F.col("_d") < F.floor(F.col("_n") * F.lit(test)), "test")
        .when(F.col("_d") < F.floor(F.col("_n") * F.lit(both)), "validation")
        .otherwise("training")
    )
    return numbered.withColumn("split", split).drop("_d", "_n")


def assign_folds(rows: DataFrame, k: int = 5, key: str = "symbol") -> DataFrame:
    """Add ``fold``: ``min(k, n)`` contiguous time blocks, larger blocks first."""
    return rows.withColumn("fold", (F.ntile(k).over(_w(key)) - 1).cast("int"))


def shuffle_batches(
    examples: DataFrame,
    batch_size: int = 32,
    seed: int = 42,
    keys: tuple[str, ...] = ("symbol", "ts"),
    bucket_bits: int = 10,
) -> DataFrame:
    """Seeded shuffle of examples into fixed-size batches.

    The order is a seeded 64-bit hash of the keys, so it does not depend on
    partitioning.  Positions are numbered without a global sort in one task:
    the hash's top ``bucket_bits`` bits cut the order into buckets of even
    size (the hash is uniform), each bucket is numbered in its own task, and
    a running sum over the per-bucket counts (at most ``2 ** bucket_bits``
    rows) gives each bucket's offset.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys])
    with_h = examples.select(*keys, h.alias("_h")).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - bucket_bits)
    )
    counts = with_h.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_b",
        (F.sum("_c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    inner = F.row_number().over(Window.partitionBy("_b").orderBy("_h", *keys)) - 1
    idx = with_h.withColumn("_i", inner).join(F.broadcast(offsets), "_b").withColumn(
        "_g", F.col("_off") + F.col("_i")
    )
    return idx.select(
        *keys,
        (F.col("_g") / batch_size).cast("bigint").alias("batch"),
        (F.col("_g") % batch_size).cast("int").alias("pos"),
    )


def latest_window(scaled: DataFrame, n: int = 8, fields: list[str] | None = None) -> DataFrame:
    """One unlabelled example per symbol from its newest ``n`` rows, oldest first.

    The per-symbol limit is applied before the shuffle, so only ``n`` rows of
    each symbol per task are exchanged.
    """
    fields = fields or [f"z_{f}" for f in BAR_FIELDS]
    newest = Window.partitionBy("symbol").orderBy(F.desc("ts"))
    top = scaled.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= n)
    agg = top.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_k"),
        F.max("ts").alias("ts"),
        F.array_sort(
            F.collect_list(F.struct(F.col("ts").alias("t"), F.array(*[F.col(f) for f in fields]).alias("v")))
        ).alias("_rows"),
    )
    return agg.where(F.col("_k") == n).select(
        "symbol", "ts", F.transform("_rows", lambda e: e["v"]).alias("x")
    )


def _seeded_rank_key(seed: int):
    return F.xxhash64(F.lit(seed), F.col("symbol"), F.col("ts"))


def balance_classes(labels: DataFrame, seed: int = 42) -> DataFrame:
    """Equal numbers of signal and no-signal examples per symbol.

    Every example of the smaller group stays; the larger group keeps as
    many, chosen by the smallest seeded hash of (symbol, ts), which does not
    depend on partitioning.  Symbols lacking one group keep nothing.
    """
    grouped = labels.withColumn(
        "_g", F.when(F.col("label") == "none", "none").otherwise("signal")
    )
    sizes = grouped.groupBy("symbol").agg(
        F.count_if(F.col("_g") == "none").alias("_none"),
        F.count_if(F.col("_g") == "signal").alias("_sig"),
    ).select("symbol", F.least("_none", "_sig").alias("_keep"))
    rank = F.row_number().over(
        Window.partitionBy("symbol", "_g").orderBy(_seeded_rank_key(seed), "ts")
    )
    return (
        grouped.join(sizes, "symbol")
        .where(F.col("_keep") > 0)
        .withColumn("_r", rank)
        .where(F.col("_r") <= F.col("_keep"))
        .select("symbol", "ts", "label")
    )


def sample_balanced_classes(labels: DataFrame, seed: int = 42) -> DataFrame:
    """Approximate balance: keep the larger group at rate ``a / b`` per symbol.

    Each example of the larger group is kept when a seeded hash of its key,
    mapped to [0, 1), falls below the rate, so the draw is independent per
    example and does not depend on partitioning.  No ranking, no shuffle
    beyond the per-symbol group sizes.
    """
    grouped = labels.withColumn(
        "_g", F.when(F.col("label") == "none", "none").otherwise("signal")
    )
    sizes = grouped.groupBy("symbol").agg(
        F.count_if(F.col("_g") == "none").alias("_none"),
        F.count_if(F.col("_g") == "signal").alias("_sig"),
    )
    u = (F.abs(F.xxhash64(F.lit(seed), F.col("symbol"), F.col("ts")) % F.lit(1 << 53)) / F.lit(float(1 << 53)))
    small_is_none = F.col("_none") <= F.col("_sig")
    is_small = F.when(small_is_none, F.col("_g") == "none").otherwise(F.col("_g") == "signal")
    rate = F.least("_none", "_sig") / F.greatest("_none", "_sig")
    return (
        grouped.join(sizes, "symbol")
        .where((F.col("_none") > 0) & (F.col("_sig") > 0))
        .where(is_small | (u < rate))
        .select("symbol", "ts", "label")
    )
