"""Balanced shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring has ``CELLS`` places.  Each shard owns many points on it, and a row
belongs to the first point clockwise from its key's place.  Shards have a row
limit; rows that meet a full shard go on clockwise to the next point whose
shard has room.  Limits sum to the number of rows, so counts differ by one at
most, and rows move only where a shard was full.

Only the number of rows in each cell, a fixed number of figures, is looked at
in one place.  Rows find their shard by their rank within their cell.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Places on the ring.
CELLS = 1 << 14


def ring_points(shards: int, points: int) -> list[tuple[int, int]]:
    """Each shard's points on the ring, in clockwise order: (place, shard)."""
    owned = [(shard, blake2b(f"{shard}/{point}".encode()).digest()) for shard in range(shards) for point in range(points)]
    return sorted((int.from_bytes(digest[:8]) % CELLS, shard) for shard, digest in owned)


def place_cells(counts: dict[int, int], shards: int, points: int) -> list[tuple[int, int, int, int, int]]:
    """Give each cell's rows to shards: (cell, from_rank, to_rank, shard, first_slot)."""
    ring = ring_points(shards, points)
    total = sum(counts.values())
    limits = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    placed = []
    for cell in sorted(counts):
        rank, point = 0, bisect_left(ring, (cell, -1))
        while rank < counts[cell]:
            shard = ring[point % len(ring)][1]
            taken = min(counts[cell] - rank, limits[shard] - filled[shard])
            if taken:
                placed.append((cell, rank, rank + taken, shard, filled[shard]))
                filled[shard] += taken
                rank += taken
            point += 1
    return placed


def shard_rows(rows: DataFrame, key: str = "doc_id", shards: int = 16, points: int = 64) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows with a null key lie at one place of the ring.  Repeated rows are
    placed one by one.  Existing columns named ``shard`` or ``slot`` are
    replaced; all others are kept.  An empty table stays empty.
    """
    rows = rows.drop("shard", "slot")
    own = rows.select(F.struct(*rows.columns).alias("row"), F.col(key).alias("key"), F.xxhash64(*rows.columns).alias("tie"))
    own = own.withColumn("cell", F.pmod(F.xxhash64("key"), F.lit(CELLS)).cast("int"))
    counts = {row[0]: row[1] for row in own.groupBy("cell").count().collect()}
    placed = rows.sparkSession.createDataFrame(
        place_cells(counts, shards, points), "cell int, first long, last long, shard int, first_slot long"
    )
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("key", "tie")) - 1
    return (
        own.withColumn("rank", rank)
        .join(F.broadcast(placed), "cell")
        .filter("rank >= first and rank < last")
        .select("row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))
    )
