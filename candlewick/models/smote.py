"""SMOTE oversampling (Chawla et al., 2002) without comparing every pair of examples.

The minority examples of a symbol are sorted along the direction in which they
spread most.  Each is compared with those next to it, then with those farther
away, until the distance along that direction alone exceeds the ``k``-th
smallest distance found.  No example beyond can be nearer, so the ``k`` nearest
are exact for series of any length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_points(points: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` nearest other rows of each row, nearest first (all others if there are fewer)."""
    size = len(points)
    k = min(k, size - 1)
    if k < 1:
        return np.zeros((size, 0), np.int64)
    centred = points - points.mean(axis=0)
    along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
    order = np.argsort(along, kind="stable")
    points, along = points[order], along[order]
    rounding = 1e-12 * np.abs(along).max()
    found, least = np.zeros((size, k), np.int64), np.full((size, k), np.inf)
    bound = np.full(size, np.inf)
    searching = {-1: np.arange(size), 1: np.arange(size)}
    for step in range(1, size):
        for side, rows in searching.items():
            rows = rows[(rows + side * step >= 0) & (rows + side * step < size)]
            gap = np.abs(along[rows + side * step] - along[rows]) - rounding
            rows = rows[(bound[rows] > 0) & (gap <= np.sqrt(bound[rows]))]
            searching[side] = rows
            distance = ((points[rows + side * step] - points[rows]) ** 2).sum(axis=1)
            nearer = distance < bound[rows]
            rows, distance = rows[nearer], distance[nearer]
            slot = least[rows].argmax(axis=1)
            least[rows, slot], found[rows, slot] = distance, rows + side * step
            bound[rows] = least[rows].max(axis=1)
        if not any(map(len, searching.values())):
            break
    found = order[found]
    nearest = np.empty_like(found)
    nearest[order] = np.take_along_axis(found, np.lexsort((found, least), axis=-1), axis=1)
    return nearest


def nearest_minority(minority: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other minority examples of each example: ``(symbol, ts, nb_rank, nb_ts, nb_v)``.

    One task holds the examples of a symbol, whose number the calendar bounds.
    """

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by("ts").combine_chunks()
        values = group.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        nearest = nearest_points(values.reshape(group.num_rows, -1), k)
        own = group.take(pa.array(np.repeat(np.arange(len(nearest)), nearest.shape[1])))
        other = group.take(pa.array(nearest.ravel()))
        rank = pa.array(np.tile(np.arange(1, nearest.shape[1] + 1, dtype=np.int32), len(nearest)))
        columns = [own.column("symbol"), own.column("ts"), rank, other.column("ts"), other.column("v")]
        return pa.table(columns, names=["symbol", "ts", "nb_rank", "nb_ts", "nb_v"])

    kind = {field.name: field.dataType.simpleString() for field in minority.schema}
    schema = f"symbol {kind['symbol']}, ts {kind['ts']}, nb_rank int, nb_ts {kind['ts']}, nb_v {kind['v']}"
    return minority.select("symbol", "ts", "v").groupBy("symbol").applyInArrow(search, schema)


def smote(examples: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Synthetic minority rows per symbol until both classes have equal counts.

    ``examples`` holds ``(symbol, ts, v array<double>, label)`` with two
    classes.  Synthetic row ``j`` of a symbol takes base example ``j mod m``
    (minority examples in time order), a partner drawn by a seeded hash from
    its nearest neighbours, and ``u`` from another seeded hash; then
    ``x = a + u * (b - a)``.  Symbols with fewer than two minority examples
    get none.
    """
    counts = examples.groupBy("symbol").agg(
        F.count_if(F.col("label") == "long").alias("_long"),
        F.count_if(F.col("label") != "long").alias("_other"),
    )
    minority_label = F.when(F.col("_long") <= F.col("_other"), "long").otherwise("none")
    sized = counts.select(
        "symbol", minority_label.alias("_min_label"),
        F.least("_long", "_other").alias("_m"),
        (F.greatest("_long", "_other") - F.least("_long", "_other")).alias("_need"),
    ).where((F.col("_m") >= 2) & (F.col("_need") > 0))
    minority = examples.join(sized, "symbol").where(F.col("label") == F.col("_min_label"))
    minority = minority.withColumn("_idx", F.row_number().over(Window.partitionBy("symbol").orderBy("ts")) - 1)
    neighbours = nearest_minority(minority, k)
    pool = neighbours.groupBy("symbol", "ts").agg(F.count(F.lit(1)).alias("_k"))
    jobs = sized.select("symbol", "_m", "_min_label", F.explode(F.sequence(F.lit(0), F.col("_need") - 1)).alias("j"))
    jobs = jobs.withColumn("_idx", F.col("j") % F.col("_m"))
    base = minority.select("symbol", "_idx", F.col("ts").alias("base_ts"), F.col("v").alias("a"))
    h1 = F.xxhash64(F.lit(seed), F.col("symbol"), F.col("j"))
    h2 = F.xxhash64(F.lit(seed + 1), F.col("symbol"), F.col("j"))
    chosen = (
        jobs.join(base, ["symbol", "_idx"])
        .join(pool.withColumnRenamed("ts", "base_ts"), ["symbol", "base_ts"])
        .withColumn("nb_rank", (F.pmod(h1, F.col("_k")) + 1).cast("int"))
        .join(neighbours.withColumnRenamed("ts", "base_ts"), ["symbol", "base_ts", "nb_rank"])
        .withColumn("u", F.pmod(h2, F.lit(1 << 30)) / F.lit(float(1 << 30)))
    )
    x = F.zip_with("a", "nb_v", lambda a, b: a + F.col("u") * (b - a))
    return chosen.select(
        "symbol", "base_ts", F.col("nb_ts").alias("partner_ts"), "u", x.alias("x"),
        F.col("_min_label").alias("label"),
    )
