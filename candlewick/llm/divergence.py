"""How far sources of a language differ in their words, and which words set them apart.

Word shares are compared for every pair of sources, so in principle for every
word.  But most words are missing from most sources, and a missing word counts
the same for all of them.  So each pair starts from the value that it would
have without any word in common or apart, and is corrected by the words that
occur.  Corrections for words in both sources come from a frequent-pattern
tree: words that occur equally often in the same sources share a path, and a
pair of nodes on a path is computed once for all words below it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import stored

#: Parts in which shares are counted.
UNIT = 1_000_000_000

#: What a text becomes before it is split at spaces: words are letters A-Z, lowered, and anything beyond ASCII.
WORD_BYTES = bytes(byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)).lower()

#: Bytes of a text that are split into words at once.
PART_BYTES = 4_000_000

#: Different words that a task counts before it passes them on.
HELD_WORDS = 1_000_000

#: Nodes of a tree before its corrections are passed on and a new one begins.
TREE_NODES = 500_000


def word_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a part at a time."""
    text, begin = text.translate(WORD_BYTES), 0
    while begin < len(text):
        end = text.find(b" ", begin + PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, and documents with it, per language and source."""
    names = ["lang", "source", "word", "times", "docs"]
    times: dict[tuple[str, str], Counter] = {}
    docs: dict[tuple[str, str], Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in times.items():
            within = docs[lang, source]
            columns = [pa.array(list(own), pa.binary()).cast(pa.string()), pa.array(own.values(), pa.int64())]
            group = [pa.array([name] * len(own), pa.string()) for name in (lang, source)]
            yield pa.RecordBatch.from_arrays([*group, *columns, pa.array([within[word] for word in own], pa.int64())], names=names)
        times.clear()
        docs.clear()

    for batch in batches:
        held = sum(map(len, times.values()))
        for lang, source, text in zip(*(batch.column(name) for name in ("lang", "source", "text")), strict=True):
            group = lang.as_py(), source.as_py()
            own, seen = times.setdefault(group, Counter()), set()
            before = len(own)
            for words in word_parts(text.as_py() or b""):
                own.update(words)
                seen.update(words)
            docs.setdefault(group, Counter()).update(seen)
            held += len(own) - before
            if held > HELD_WORDS:
                yield from counted()
                held = 0
    yield from counted()


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class PatternTree:
    """Rows of (source, share) in source order, with multiplicities, as shared paths from a root."""

    def __init__(self):
        self.nodes: dict[tuple, int] = {}
        self.rows: list[int] = []

    def insert(self, pattern: list[dict], rows: int) -> None:
        node = -1
        for item in pattern:
            node = self.nodes.setdefault((node, item["place"], item["share"], item["missing"]), len(self.nodes))
            if node == len(self.rows):
                self.rows.append(0)
            self.rows[node] += rows

    def corrections(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Source, other source and the summed correction, both ways, over all nodes with each of their ancestors."""
        parent, place, share, missing = np.array(list(self.nodes), np.int64).reshape(-1, 4).T
        rows, sources = np.array(self.rows, np.int64), int(place.max(initial=0)) + 1
        found: list[tuple[np.ndarray, np.ndarray]] = []
        node, above = np.arange(len(parent)), parent
        while len(node := node[above >= 0]):
            above = above[above >= 0]
            for one, other in ((node, above), (above, node)):
                p, p0, q, q0 = share[one], missing[one], share[other], missing[other]
                value = rows[node] * (gap(p, q) - gap(p, q0) - gap(p0, q) + gap(p0, q0))
                pairs, index = np.unique(place[one] * sources + place[other], return_inverse=True)
                total = np.zeros(len(pairs), np.int64)
                np.add.at(total, index, value)
                found.append((pairs, total))
            above = parent[above]
        pairs = np.concatenate([pairs for pairs, _ in found]) if found else np.zeros(0, np.int64)
        totals = np.concatenate([total for _, total in found]) if found else pairs
        return pairs // sources, pairs % sources, totals


def tree_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections of source pairs from sorted patterns; trees that grow too large are taken down in between."""
    tree, lang = PatternTree(), None

    def corrected() -> pa.RecordBatch:
        place, other, value = tree.corrections()
        columns = [pa.array([lang] * len(place), pa.string()), pa.array(place, pa.int32()), pa.array(other, pa.int32()), pa.array(value)]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "place", "other", "value"])

    for batch in batches:
        for row in batch.to_pylist():
            if tree.nodes and (row["lang"] != lang or len(tree.nodes) > TREE_NODES):
                yield corrected()
                tree = PatternTree()
            lang = row["lang"]
            tree.insert(row["pattern"], row["words"])
    if tree.nodes:
        yield corrected()


def share(times: Column, size: Column) -> Column:
    """A word's share in parts of ``UNIT``, smoothed and never 0; exact for any count."""
    parts = F.lit(UNIT).cast("decimal(10,0)") * (times + 1).cast("decimal(19,0)")
    return F.call_function("div", parts, F.nullif(size, F.lit(0)).cast("decimal(19,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def audit_sources(docs: DataFrame, least_docs: int = 3, most_words: int = 200) -> DataFrame:
    """Compare the word shares of all sources of each language in ``docs`` (text, lang, source).

    Words occur in at least ``least_docs`` documents of their language.  Part
    ``pair`` gives, for each source and each other one, the squared differences
    of their shares over the other's share, summed over all words.  Part
    ``term`` gives the same figure of single words against the whole language,
    for words that a source uses more; only its ``most_words`` first.  Both are
    ranked from 1 by value, then by item.

    A null text, lang or source counts as an empty one.  Sources without words
    take part, too; in a language without words all values are 0.  Repeated
    rows count each, other columns are ignored, and an empty table gives no rows.
    """
    filled = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    by_name = Window.partitionBy("lang").orderBy("source")
    groups = stored(filled.select("lang", "source").distinct().withColumn("place", F.row_number().over(by_name) - 1), "audit-sources")

    counted = filled.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        count_words, "lang string, source string, word string, times long, docs long"
    )
    counted = counted.join(groups, ["lang", "source"]).drop("source").repartition("lang", "word")
    counted = counted.groupBy("lang", "word", "place").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
    pattern = F.sort_array(F.collect_list(F.struct("place", "times"))).alias("pattern")
    words = counted.groupBy("lang", "word").agg(pattern, F.sum("times").alias("total"), F.sum("docs").alias("docs"))
    words = stored(words.filter(F.col("docs") >= least_docs).drop("docs"), "audit-words")

    patterns = words.groupBy("lang", "pattern").agg(F.count("*").alias("words"))
    patterns = stored(patterns, "audit-patterns")
    known = patterns.groupBy("lang").agg(F.sum("words").alias("known"))
    items = patterns.select("lang", "words", F.explode("pattern").alias("item")).select("lang", "words", "item.*")
    used = items.groupBy("lang", "place").agg(F.sum(F.col("times") * F.col("words")).alias("used"))
    sizes = groups.join(known, "lang", "left").join(used, ["lang", "place"], "left").fillna(0, ["known", "used"])
    sizes = stored(sizes.withColumn("missing", share(F.lit(0), F.col("used") + F.col("known"))), "audit-sizes")

    by_place = F.transform(F.sort_array(F.collect_list(F.struct("place", "used"))), lambda x: x["used"])
    langs = sizes.groupBy("lang").agg(by_place.alias("used"), F.max("known").alias("known"), F.sum("used").alias("all_used"))

    def item_share(item: Column) -> Column:
        return share(item["times"], F.get("used", item["place"]) + F.col("known"))

    shares = F.transform(
        "pattern",
        lambda x: F.struct(x["place"], item_share(x).alias("share"), share(F.lit(0), F.get("used", x["place"]) + F.col("known")).alias("missing")),
    )
    ranged = patterns.repartitionByRange("lang", "pattern").sortWithinPartitions("lang", "pattern")
    together = ranged.join(langs, "lang").select("lang", shares.alias("pattern"), "words")
    together = together.mapInArrow(tree_corrections, "lang string, place int, other int, value long")

    others = sizes.select("lang", F.col("place").alias("other"), F.col("source").alias("item"), F.col("missing").alias("other_missing"))
    single = items.groupBy("lang", "place", "times").agg(F.sum("words").alias("words")).join(sizes, ["lang", "place"])
    single = single.withColumn("share", share(F.col("times"), F.col("used") + F.col("known"))).join(others, "lang").filter("place != other")
    p, p0, q0 = F.col("share"), F.col("missing"), F.col("other_missing")
    one_way = F.struct("place", "other", (F.col("words") * (difference(p, q0) - difference(p0, q0))).alias("value"))
    back = F.struct(
        F.col("other").alias("place"), F.col("place").alias("other"), (F.col("words") * (difference(q0, p) - difference(q0, p0))).alias("value")
    )
    single = single.select("lang", F.explode(F.array(one_way, back)).alias("part")).select("lang", "part.*")
    corrections = together.unionByName(single).groupBy("lang", "place", "other").agg(F.sum("value").alias("correction"))

    pairs = sizes.join(others, "lang").filter("place != other").join(corrections, ["lang", "place", "other"], "left")
    value = F.coalesce(F.col("known") * difference(p0, q0), F.lit(0)) + F.coalesce("correction", F.lit(0))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))

    terms = words.join(langs, "lang").select("lang", "word", "total", "used", "known", "all_used", F.explode("pattern").alias("item"))
    terms = terms.select(
        "lang",
        "word",
        F.col("item.place").alias("place"),
        item_share(F.col("item")).alias("p"),
        share(F.col("total"), F.col("all_used") + F.col("known")).alias("q"),
    ).filter("p > q")
    terms = terms.join(groups, ["lang", "place"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"), difference(F.col("p"), F.col("q")).alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)) for rows in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].filter(F.col("rank") <= most_words))
