"""Removal of line blocks that repeat anywhere in the corpus.

A block of lines is a copy if each pair of neighbouring lines in it occurs at
an earlier place.  So texts are compared pair by pair, over all documents: a
block is found whatever stands around it, and however short it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.stretches import covered
from candlewick.llm.words import SPACES, row_sums, slices, text_bytes
from candlewick.session import stored

#: Bytes of a pair's digest; different pairs never share one in practice.
DIGEST_BYTES = 16


@dataclass
class Lines:
    """The lines of many texts: bounds in ``data`` (with line breaks), and each text's range of lines."""

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray


def line_table(texts: pa.Array) -> Lines:
    """Find all lines of a text column; null and empty texts have none."""
    data, bounds = text_bytes(texts)
    starts = np.union1d(bounds[:-1], np.flatnonzero(data == 0x0A) + 1)
    starts = starts[starts < len(data)]
    return Lines(data, np.append(starts, len(data)), np.searchsorted(starts, bounds))


def line_pairs(lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """All neighbouring lines with words: their row, range of lines in it, and digest.

    Empty lines between the two count as part of the pair.  Those after it are
    in its range, but not in its digest, and neither is the last line break.
    """
    visible = np.append(0, np.cumsum(~SPACES[lines.data]))[lines.bounds]
    filled = np.flatnonzero(np.diff(visible) > 0)
    rows = np.searchsorted(lines.first, filled, "right") - 1
    after = np.minimum(np.append(filled[1:], len(lines.bounds) - 1), lines.first[rows + 1])
    pairs = np.flatnonzero(rows[1:] == rows[:-1])
    ends = lines.bounds[filled[pairs + 1] + 1]
    ends = ends - (lines.data[ends - 1] == 0x0A)
    text = memoryview(lines.data.tobytes())
    places = zip(lines.bounds[filled[pairs]].tolist(), ends.tolist(), strict=True)
    digests = [blake2b(text[begin:end], digest_size=DIGEST_BYTES).digest() for begin, end in places]
    rows = rows[pairs]
    return rows, filled[pairs] - lines.first[rows], after[pairs + 1] - lines.first[rows], digests


def pairs_by_digest(part: pa.RecordBatch) -> pa.RecordBatch:
    """Each distinct pair of a batch (doc_id, row_key, text) once, with all its places, the lowest first."""
    rows, begins, ends, digests = line_pairs(line_table(part.column("text")))
    by_id = [("doc_id", "ascending"), ("row_key", "ascending")]
    rank = np.argsort(pc.sort_indices(part.select(["doc_id", "row_key"]), sort_keys=by_id, null_placement="at_end").to_numpy())
    row_keys = part.column("row_key").to_numpy()[rows]
    known = list(zip(rows.tolist(), row_keys.tolist(), begins.tolist(), ends.tolist(), strict=True))
    found: dict[bytes, list[dict]] = {}
    lowest = []
    for i in np.lexsort((begins, rank[rows])).tolist():
        row, row_key, begin, end = known[i]
        places = found.setdefault(digests[i], [])
        if not places:
            lowest.append(row)
        places.append({"row_key": row_key, "begin": begin, "end": end})
    place = pa.struct({"row_key": pa.int64(), "begin": pa.int32(), "end": pa.int32()})
    columns = [
        pa.array(list(found), pa.binary()),
        part.column("doc_id").take(pa.array(lowest, pa.int64())),
        pa.array(list(found.values()), pa.list_(place)),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["digest", "doc_id", "places"])


def without_lines(texts: pa.Array, ranges: pa.Array) -> dict[str, pa.Array]:
    """The texts without the lines in their ranges, with counts; a last line ends as the text did."""
    lines = line_table(texts)
    gone = covered(ranges, lines.first)
    sizes = np.where(gone, 0, np.diff(lines.bounds))
    kept = lines.data[np.repeat(~gone, np.diff(lines.bounds))].tobytes()
    bounds = np.append(0, np.cumsum(sizes))[lines.first]
    counts = np.diff(lines.first)
    cut = np.zeros(len(counts), bool)
    last = lines.first[1:][counts > 0] - 1
    cut[counts > 0] = gone[last] & (lines.data[lines.bounds[last + 1] - 1] != 0x0A)
    ends = np.maximum(bounds[:-1], bounds[1:] - cut)
    left = [kept[begin:end] for begin, end in zip(bounds[:-1].tolist(), ends.tolist(), strict=True)]
    nulls = texts.is_null().to_pylist()
    return {
        "text": pa.array([None if null else x.decode() for x, null in zip(left, nulls, strict=True)], pa.string()),
        "n_lines": pa.array(counts.astype(np.int64)),
        "n_removed": pa.array(row_sums(gone, lines.first).astype(np.int64)),
    }


def remove_repeated_lines(docs: DataFrame, number: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text) with repeated line blocks taken out of ``text``.

    Adds ``n_lines`` and ``n_removed`` (lines).  A line is removed if it and a
    neighbouring line, both with words, also stand together at an earlier
    place: in a lower doc_id, or before in the same text.  All pairs are judged
    on the input, and every removed line stays at its earliest such place.
    Empty lines within a removed block and right after it go, too.

    A text may become empty; its row stays.  Null and empty texts are left
    alone, all other columns are kept, and repeated rows count as documents of
    their own.

    Rows are numbered and stored first.  If ``docs`` is a stored table whose
    rows have a number each, name that column in ``number``; no copy of the
    texts is written then.
    """
    docs = docs.drop("n_lines", "n_removed")
    others = [field for field in docs.schema if field.name != "text"]
    kept = F.struct(*[F.col(f"`{field.name}`") for field in others]).alias("others")
    row_key = F.col(f"`{number}`") if number else F.monotonically_increasing_id()
    rows = docs.select("doc_id", "text", kept, row_key.alias("row_key"))
    if not number:
        rows = stored(rows, "line-rows")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(pairs_by_digest, slices(batch, "text"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                new = without_lines(part.column("text"), part.column("ranges"))
                old = part.column("others").flatten()
                yield pa.RecordBatch.from_arrays([*old, *new.values()], names=[*(x.name for x in others), *new])

    place = "array<struct<row_key: long, begin: int, end: int>>"
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = rows.select("doc_id", "row_key", "text").mapInArrow(pairs, f"digest binary, doc_id {id_type}, places {place}")
    lowest = F.col("places")[0]
    equal = Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last(), lowest["row_key"], lowest["begin"])
    later = found.withColumn("from", F.when(F.row_number().over(equal) > 1, 1).otherwise(2))
    later = later.select(F.explode(F.slice("places", F.col("from"), F.size("places"))).alias("place"))
    ranges = later.groupBy("place.row_key").agg(F.collect_list(F.struct("place.begin", "place.end")).alias("ranges"))

    fields = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in others)
    judged = rows.drop("doc_id").join(ranges, "row_key", "left").select("text", "others", "ranges")
    cleaned = judged.mapInArrow(clean, f"{fields}text string, n_lines long, n_removed long")
    return cleaned.select(*docs.columns, "n_lines", "n_removed")
