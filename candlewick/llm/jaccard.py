"""Near duplicates by the Jaccard similarity of five-word shingles.

Documents with equal shingle sets are one node.  Nodes meet in tiles, each
made by a few smallest hashes that similar sets have in common; a link at the
least similarity is in no common tile with a probability under 2e-8.

A tile is compared in turns.  First its members are compared with one of them
only, which already joins most groups of copies.  Then members that are still
in different components are compared: within a tile, in order of set size, only
sizes close enough for a link are looked at, and bitmaps of the hashed
shingles bound the overlap from above.  At first just enough of these pairs are
taken to connect a tile, so that a large group of near copies costs as many
pairs as it has members; only what is still apart is then compared in full.
Pairs are decided by intersecting the sorted shingle arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import components
from candlewick.llm.words import gram_hashes, keys, mix, slices, word_table
from candlewick.session import stored

SHINGLE_WORDS = 5

#: Tiles per document, and smallest hashes that make one tile.
TILES = 48
TILE_HASHES = 4

#: Least similarity of a link, in hundredths.
LEAST_PERCENT = 75

#: Connecting pairs are taken again as long as at least this share of them, in hundredths, are links.
USEFUL_PERCENT = 10

#: Bits of a bitmap for each shingle, before rounding up to a power of two.
BITS_PER_SHINGLE = 8


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than five words is one shingle, one without words has none.
    """
    words = word_table(texts, lower=True)
    hashes = words.hashes()
    grams = gram_hashes(hashes, SHINGLE_WORDS)
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - begin >= SHINGLE_WORDS:
            yield np.unique(grams[begin : end - SHINGLE_WORDS + 1])
        elif end > begin:
            yield gram_hashes(hashes[begin:end], end - begin) + np.uint64(end - begin)
        else:
            yield grams[:0]


def tile_keys(shingles: np.ndarray) -> np.ndarray:
    """The tiles of a set: for each, some smallest values under its own hash functions."""
    factors = keys(TILES * TILE_HASHES, seed=11)
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[begin : begin + 1024, None] * factors).min(axis=0), out=least)
    grouped = mix(least).reshape(TILES, TILE_HASHES) * keys(TILE_HASHES, seed=12)
    return mix(grouped.sum(axis=1) + np.arange(TILES, dtype=np.uint64)).view(np.int64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit set for each hashed shingle; larger sets have longer bitmaps."""
    bits = 1 << max(6, (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    flags = np.zeros(bits, np.uint8)
    flags[(shingles & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(flags, bitorder="little").view(np.uint64)


def folded(map_: np.ndarray, width: int) -> np.ndarray:
    """A bitmap as it would be with ``width`` words: longer ones are laid over themselves."""
    return np.bitwise_or.reduce(map_.reshape(-1, width), axis=0)


def may_link(size: int, sizes: np.ndarray, own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which others could link by size and bit counts.

    Each bit that only one of two bitmaps has stands for a shingle that the
    other set lacks, so bit counts bound the overlap from above.
    """
    apart = np.bitwise_count(own & ~others).sum(axis=1), np.bitwise_count(others & ~own).sum(axis=1)
    overlap = np.minimum(size - apart[0].astype(np.int64), sizes - apart[1].astype(np.int64))
    return 100 * overlap >= LEAST_PERCENT * (size + sizes - overlap)


def linked(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two sorted sets are similar enough."""
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= LEAST_PERCENT * (len(left) + len(right) - common)


def largest_group(groups: np.ndarray) -> int:
    """The most frequent label."""
    labels, counts = np.unique(groups, return_counts=True)
    return int(labels[np.argmax(counts)])


class Tile:
    """The members of one tile in order of set size."""

    def __init__(self, nodes: np.ndarray, groups: np.ndarray, sizes: np.ndarray, maps: list[bytes]) -> None:
        order = np.argsort(sizes, kind="stable")
        self.nodes, self.groups, self.sizes = nodes[order], groups[order], sizes[order]
        own = [np.frombuffer(maps[i], np.uint64) for i in order]
        width = min(map(len, own))
        self.table = np.array([folded(x, width) for x in own])

    def similar(self, i: int, wanted: np.ndarray) -> np.ndarray:
        """The places of those ``wanted`` members that may link with member ``i``."""
        begin = np.searchsorted(100 * self.sizes, LEAST_PERCENT * self.sizes[i])
        end = np.searchsorted(LEAST_PERCENT * self.sizes, 100 * self.sizes[i], "right")
        others = begin + np.flatnonzero(wanted[begin:end])
        return others[may_link(int(self.sizes[i]), self.sizes[others], self.table[i], self.table[others])]

    def open_pairs(self) -> list[tuple[int, int]]:
        """All pairs that lie in different components and may link."""
        largest = largest_group(self.groups)
        places = np.arange(len(self.nodes))
        pairs = []
        for i in np.flatnonzero(self.groups != largest).tolist():
            others = self.similar(i, (self.groups != self.groups[i]) & ((places > i) | (self.groups == largest)))
            pairs += [(int(self.nodes[i]), int(self.nodes[j])) for j in others]
        return pairs

    def connecting_pairs(self, turn: int) -> list[tuple[int, int]]:
        """Pairs that may link, just enough to connect the components that such pairs connect.

        Members take their turn in an order that all tiles share, so that
        tiles of one group of near copies mostly find the same pairs.
        """
        groups = self.groups.copy()
        largest = largest_group(groups)
        pairs = []
        for i in np.argsort(mix(self.nodes.view(np.uint64) + np.uint64(turn))).tolist():
            if groups[i] == largest:
                continue
            others = self.similar(i, groups != groups[i])
            if len(others):
                joined, at = np.unique(groups[others], return_index=True)
                pairs += [(int(self.nodes[i]), int(self.nodes[j])) for j in others[at]]
                groups[np.isin(groups, joined)] = groups[i]
                largest = largest_group(groups)
        return pairs


def signatures(docs: DataFrame) -> DataFrame:
    """Each document's set size, set key and tiles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part.column("text")))
                tiles = [tile_keys(x) if len(x) else x.view(np.int64) for x in sets]
                both = [np.array([x.sum(), mix(x).sum()], np.uint64).tobytes() for x in sets]
                columns = [
                    part.column("doc_id"),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array(both, pa.binary()),
                    pa.array(tiles, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key", "tiles"])

    schema = "doc_id long, n_shingles long, set_key binary, tiles array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True)
            passed = [linked(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in both]
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def sets_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The sorted shingle hashes of the documents in ``nodes``, their number and bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part.column("text")))
                columns = [
                    part.column("node"),
                    pa.array([x.tobytes() for x in sets], pa.binary()),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([bitmap(x).tobytes() for x in sets], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "shingles", "n_shingles", "bits"])

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    return texts.join(nodes, "node", "left_semi").mapInArrow(
        run, "node long, shingles binary, n_shingles long, bits binary"
    )


def open_tiles(members: DataFrame, joined: DataFrame) -> DataFrame:
    """The members (tile, node) of tiles that hold several components, with their component."""
    label = F.coalesce("component", "node").alias("component")
    labelled = members.join(joined, "node", "left").select("tile", "node", label)
    several = labelled.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return labelled.join(several.filter("low < high").select("tile"), "tile", "left_semi")


def tile_pairs(members: DataFrame, turn: int | None = None) -> DataFrame:
    """Pairs of different components that may link, from members (tile, node, component, n_shingles, bits).

    With a ``turn``, only as many as connect each tile; turns prefer different pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None

        def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
            tiles = table.column("tile").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(tiles)) + 1).tolist(), len(tiles)]
            columns = [table.column(name).to_numpy() for name in ("node", "component", "n_shingles")]
            maps = table.column("bits").to_pylist()
            found: list[tuple[int, int]] = []
            for begin, end in zip(cuts, cuts[1:], strict=False):
                if end - begin > 1:
                    tile = Tile(*[column[begin:end] for column in columns], maps[begin:end])
                    found += tile.open_pairs() if turn is None else tile.connecting_pairs(turn)
            if found:
                distinct = np.unique(np.sort(np.array(found, np.int64), axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(distinct[:, 0]), pa.array(distinct[:, 1])], names=["a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            tiles = table.column("tile").to_numpy()
            last = int(np.searchsorted(tiles, tiles[-1])) if len(tiles) else 0
            yield from pairs(table.slice(0, last))
            rest = table.slice(last)
        if rest is not None and rest.num_rows:
            yield from pairs(rest)

    columns = ["tile", "node", "component", "n_shingles", "bits"]
    sorted_ = members.select(*columns).repartition("tile").sortWithinPartitions("tile")
    return sorted_.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near duplicates in ``docs`` (doc_id, text).

    Returns ``doc_id``, ``n_shingles`` (distinct five-word shingles, A-Z
    lowered) and ``component_id``: the smallest doc_id reachable by links, the
    document's own if it has none.  Two documents link if their shingle sets
    have a Jaccard similarity of 0.75 or more.

    A null or empty text links with nothing.  Repeated rows are returned as
    often as they come; rows that share a doc_id count as one document.  A row
    with a null doc_id belongs to a group only if its shingles equal those of a
    numbered document, else its component is null.  Other columns are ignored;
    an empty table gives no rows.
    """
    signed = stored(signatures(docs), "shingle-signatures")
    filled = signed.filter("n_shingles > 0 and doc_id is not null")
    nodes = stored(filled.groupBy("set_key").agg(F.min("doc_id").alias("node")), "shingle-nodes")
    one = signed.join(nodes.select(F.col("node").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi")
    one = one.withColumnRenamed("doc_id", "node")

    postings = one.select("node", F.explode("tiles").alias("tile"))
    shared = postings.groupBy("tile").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    members = stored(postings.join(shared.select("tile", "first"), "tile"), "shingle-tiles")
    sets = stored(sets_of(docs, members.select("node").distinct()), "shingle-sets")

    stars = members.filter("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(verified(stars, sets), "shingle-links")
    maps = sets.select("node", "n_shingles", "bits")
    rest = stored(open_tiles(members.filter("node != first").select("tile", "node"), components(links)), "shingle-open-tiles")
    for turn in count():
        pairs = stored(tile_pairs(rest.join(maps, "node"), turn), "shingle-pairs")
        new = stored(verified(pairs, sets), "shingle-links")
        links = links.unionByName(new)
        n_new = new.count()
        if n_new:
            rest = stored(open_tiles(rest.select("tile", "node"), components(links)), "shingle-open-tiles")
        if 100 * n_new <= USEFUL_PERCENT * pairs.count():
            break
    found = components(links.unionByName(verified(tile_pairs(rest.join(maps, "node")), sets)))

    grouped = signed.join(nodes, "set_key", "left").join(found, "node", "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
