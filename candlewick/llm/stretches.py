"""Finding passages that occur more than once, at any place of any document.

Every window of a fixed length holds one anchor: the smallest of the hashes of
its short parts.  Equal windows have equal anchors at equal places, so a window
can only repeat if its anchor does.  Neighbouring windows mostly share their
anchor, and together they form one stretch of text.

The steps, all of them over the whole corpus:

1. count the anchors; those that occur once are done with;
2. cut out the stretches around the others and keep each distinct one once,
   with its number of occurrences;
3. bring the stretches of an anchor together and compare them there, by a
   method that the caller chooses;
4. carry the repeated ranges back to the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.words import slices
from candlewick.session import stored

#: Bits of a distance within a stretch; windows must be shorter than these can tell.
PLACE_BITS = 12

#: Bytes of stretches that are compared at once; the stretches of one anchor stay together.
COMPARED_BYTES = 4_000_000


@dataclass
class Marks:
    """Stretches of a text column.

    For each: its row, its anchor, the first and last start of its windows in
    the row, and the anchor's distance from the first.
    """

    rows: np.ndarray
    anchors: np.ndarray
    begins: np.ndarray
    lasts: np.ndarray
    places: np.ndarray


@dataclass
class Stretch:
    """A distinct stretch with the place of its anchor, its number of occurrences and where they are."""

    text: bytes
    place: int
    copies: int
    found: list[dict]


class Method(Protocol):
    """What a search for repeats needs to know of its units, words or bytes."""

    window: int

    def mark(self, texts: pa.Array) -> Marks:
        """All stretches of a text column."""

    def cutter(self, texts: pa.Array) -> Callable[[int, int, int], bytes]:
        """Gives the units from one place to another of a row."""

    def compare(self, groups: list[list[Stretch]]) -> Iterator[tuple[Stretch, list[tuple[int, int]]]]:
        """The repeated ranges within each stretch; stretches in a group have equal anchors."""


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def marks_from_hashes(hashes: np.ndarray, first: np.ndarray, window: int, part: int) -> Marks:
    """Stretches from the hashes of all parts (``part`` units each) of rows with bounds ``first``.

    The lowest bits of a hash are replaced by its place, so that the smallest
    value also tells where it is; of equal hashes in a window the first counts.
    """
    total = int(first[-1])
    width = window - part + 1
    if total < window:
        none = np.zeros(0, np.int64)
        return Marks(none, none, none, none, none)
    bits = np.uint64(max(1, total.bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    tagged = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    least = smallest_in_windows(tagged, width)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(least)]
    valid = first[rows + 1] - np.arange(len(least)) >= window
    change = np.ones(len(least), bool)
    change[1:] = (least[1:] != least[:-1]) | (rows[1:] != rows[:-1]) | ~valid[:-1]
    begins = np.flatnonzero(change & valid)
    ends = np.append(np.flatnonzero(change | ~valid), len(least))
    lasts = ends[np.searchsorted(ends, begins, "right")] - 1
    places = (least[begins] & low).astype(np.int64)
    rows = rows[begins]
    return Marks(rows, hashes[places].view(np.int64), begins - first[rows], lasts - first[rows], places - begins)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of the text, equal for equal texts: a hash and the length in bytes."""
    return docs.withColumns({"key": F.xxhash64("text"), "size": F.octet_length("text")})


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places in as few ranges as possible."""
    found: list[tuple[int, int]] = []
    for begin, end in sorted(ranges):
        if found and begin <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((begin, end))
    return found


def all_marks(docs: DataFrame, method: Method) -> DataFrame:
    """One row per stretch: the text's key, the anchor, and a mark that holds its place.

    There are many of them, so a mark is one number: the first window's start,
    then the number of further windows and the anchor's distance.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = method.mark(part.column("text"))
                rows = pa.array(found.rows)
                mark = (found.begins << 2 * PLACE_BITS) + ((found.lasts - found.begins) << PLACE_BITS) + found.places
                columns = [part.column("key").take(rows), pa.array(found.anchors), pa.array(mark)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "anchor", "mark"])

    return keyed(docs).select("key", "text").mapInArrow(run, "key long, anchor long, mark long")


def cut_stretches(docs: DataFrame, marks: DataFrame, method: Method) -> DataFrame:
    """The stretches at ``marks`` with their text; those equal within a batch come as one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                cut = method.cutter(part.column("text"))
                columns = [part.column(name).to_pylist() for name in ("key", "size", "marks")]
                copies = Counter(zip(*columns[:2], strict=True))
                done: set[tuple[int, int]] = set()
                found: dict[tuple[int, int, bytes], list[dict]] = {}
                for row, (key, size, marked) in enumerate(zip(*columns, strict=True)):
                    if (key, size) in done:
                        continue
                    done.add((key, size))
                    for anchor, mark in map(dict.values, marked):
                        begin, distance = mark >> 2 * PLACE_BITS, mark % (1 << PLACE_BITS)
                        last = begin + (mark >> PLACE_BITS) % (1 << PLACE_BITS)
                        place = {"key": key, "size": size, "begin": begin, "copies": copies[key, size]}
                        found.setdefault((anchor, distance, cut(row, begin, last + method.window)), []).append(place)
                columns = [pa.array([key[i] for key in found], kind) for i, kind in enumerate(kinds)]
                columns.append(pa.array(found.values(), found_type))
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "place", "stretch", "found"])

    kinds = [pa.int64(), pa.int32(), pa.binary()]
    found_type = pa.list_(pa.struct({"key": pa.int64(), "size": pa.int32(), "begin": pa.int32(), "copies": pa.int32()}))
    texts = keyed(docs).select("key", "size", "text").join(marks, "key")
    schema = "anchor long, place int, stretch binary, found array<struct<key: long, size: int, begin: int, copies: int>>"
    return texts.mapInArrow(run, schema)


def anchor_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list[Stretch]]]:
    """Distinct stretches by anchor, some anchors at a time, from rows sorted by anchor."""
    groups: list[list[Stretch]] = []
    group: dict[tuple[int, bytes], Stretch] = {}
    anchor, held = None, 0
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("anchor", "place", "stretch", "found")]
        for own, place, text, found in zip(*columns, strict=True):
            if own != anchor:
                groups.append(list(group.values()))
                group, anchor = {}, own
                if held > COMPARED_BYTES:
                    yield groups
                    groups, held = [], 0
            known = group.setdefault((place, text), Stretch(text, place, 0, []))
            known.copies += sum(x["copies"] for x in found)
            known.found += found
            held += len(text)
    yield [*groups, list(group.values())]


def repeated_ranges(docs: DataFrame, method: Method) -> DataFrame:
    """For every distinct text with repeats: its key and the ``ranges`` (begin, end) of units they cover.

    ``docs`` needs a column ``text``.  A unit is covered if it lies in a window
    that also starts anywhere else, in the same or another row.
    """
    marks = stored(all_marks(docs.filter("text is not null"), method), "repeat-marks")
    recurring = marks.groupBy("anchor").count().filter("count > 1").select("anchor")
    marked = F.collect_set(F.struct("anchor", "mark")).alias("marks")
    marks = marks.join(recurring, "anchor", "left_semi").groupBy("key").agg(marked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in anchor_groups(batches):
            rows = [
                (place["key"], place["size"], place["begin"] + begin, place["begin"] + end)
                for stretch, ranges in method.compare([group for group in groups if group])
                for begin, end in merged(ranges)
                for place in stretch.found
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["key", "size", "begin", "end"])

    stretches = cut_stretches(docs.filter("text is not null"), marks, method)
    stretches = stretches.repartition("anchor").sortWithinPartitions("anchor")
    ranges = stored(stretches.mapInArrow(run, "key long, size int, begin int, end int"), "repeat-ranges")
    return ranges.groupBy("key", "size").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))


def without_repeats(docs: DataFrame, method: Method, clean: Callable[[pa.Array, pa.Array], dict], added: str) -> DataFrame:
    """``docs`` with the columns that ``clean`` makes of their texts and repeated ranges.

    ``clean`` returns the new ``text`` and the columns that ``added`` describes;
    these replace columns of the same names.  All other columns stay.
    """
    docs = docs.drop(*[field.split()[0] for field in added.split(", ")])
    others = [field for field in docs.schema if field.name != "text"]
    rows = docs.select("text", F.struct(*[F.col(f"`{field.name}`") for field in others]).alias("others"))
    rows = keyed(rows).join(repeated_ranges(docs.select("text"), method), ["key", "size"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                new = clean(part.column("text"), part.column("ranges"))
                old = part.column("others").flatten()
                yield pa.RecordBatch.from_arrays([*old, *new.values()], names=[*(x.name for x in others), *new])

    fields = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in others)
    cleaned = rows.select("text", "others", "ranges").mapInArrow(run, f"{fields}text string, {added}")
    return cleaned.select(*docs.columns, *[field.split()[0] for field in added.split(", ")])


def covered(ranges: pa.Array, first: np.ndarray) -> np.ndarray:
    """Flags of all units of all rows (bounds ``first``) that lie in one of their row's ranges."""
    change = np.zeros(int(first[-1]) + 1, np.int64)
    for begin, own in zip(first.tolist(), ranges.to_pylist(), strict=False):
        for x in own or ():
            change[begin + x["begin"]] += 1
            change[begin + x["end"]] -= 1
    return np.cumsum(change)[:-1] > 0
