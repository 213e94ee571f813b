"""Packing documents into fixed-size training sequences, best fit first.

Every document ends with an end token.  Documents longer than a window are
first cut into full windows; what is left of each document goes, longest
first, into the open window with the least room that still holds it.  A
segment tree over remaining room finds that window.  Windows that stay too
empty are taken apart again and their pieces laid end to end into full
windows, so each input partition pads one sequence at most noticeably.

Partitions are packed on their own: nothing is shuffled, and a task holds the
ids of ``GROUP_TOKENS`` tokens at most, besides one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from candlewick.llm.tokens import text_encoder

#: Tokens of unfilled pieces that a task gathers before it packs them.
GROUP_TOKENS = 4_000_000

#: Sequence numbers that each input partition can use.
PARTITION_SEQUENCES = 1 << 36


@dataclass
class Piece:
    """``ids`` of the document ``doc`` from place ``start`` on; ``total`` is the document's length."""

    doc: int | None
    start: int
    ids: np.ndarray
    total: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head, rest = self.ids[:length], self.ids[length:]
        return Piece(self.doc, self.start, head, self.total), Piece(self.doc, self.start + length, rest, self.total)


class RoomTree:
    """Open windows by remaining room; a node tells whether any window lies below it."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node:
            self.count[node] += 1
            node //= 2

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest window with room for ``length``: (room, window)."""
        node = length + self.leaves
        while not self.count[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.count[node] -= 1
            node //= 2
        return room, self.windows[room].pop()


def best_fit(pieces: list[Piece], window: int) -> list[list[Piece]]:
    """Best-fit decreasing: each piece, longest first, into the tightest open window."""
    rooms, packed = RoomTree(window), []
    for piece in sorted(pieces, key=lambda piece: -len(piece.ids)):
        found = rooms.take(len(piece.ids))
        if found is None:
            found = window, len(packed)
            packed.append([])
        room, place = found
        packed[place].append(piece)
        if room > len(piece.ids):
            rooms.add(room - len(piece.ids), place)
    return packed


def end_to_end(pieces: list[Piece], window: int) -> list[list[Piece]]:
    """Lay pieces one after another into full windows, cutting where a window ends."""
    packed: list[list[Piece]] = [[]]
    room = window
    for piece in pieces:
        while len(piece.ids) > room:
            head, piece = piece.cut(room)
            packed[-1].append(head)
            packed.append([])
            room = window
        packed[-1].append(piece)
        room -= len(piece.ids)
        if not room:
            packed.append([])
            room = window
    return [window_ for window_ in packed if window_]


def pack_group(pieces: list[Piece], window: int, most_padding: float) -> tuple[list[list[Piece]], list[Piece]]:
    """Well-filled windows, and the pieces of the last unfilled one for the next group."""
    good, loose = [], []
    for packed in best_fit(pieces, window):
        padding = window - sum(len(piece.ids) for piece in packed)
        if padding <= most_padding * window:
            good.append(packed)
        else:
            loose += packed
    good += end_to_end(loose, window)
    if loose and sum(len(piece.ids) for piece in good[-1]) < window:
        return good[:-1], good[-1]
    return good, []


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    window: int = 1024,
    end_id: int = 0,
    most_padding: float = 0.01,
    with_ids: bool = True,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (over little-endian 32-bit ids), ``doc_tokens``
    (with the end token), ``sequence_id``, ``offset`` (its place there) and, if
    asked for, its token ``ids``.  Every token lies in exactly one piece.

    A null or empty text is a document of only its end token.  Repeated rows
    are packed once each; a null ``doc_id`` stays null; other columns are
    ignored; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    schema += ", ids array<int>" * with_ids

    def rows(packed: list[list[Piece]], sequence: int, id_kind: pa.DataType) -> pa.RecordBatch:
        members = [(piece, sequence + place) for place, window_ in enumerate(packed) for piece in window_]
        lengths = np.array([len(piece.ids) for piece, _ in members], np.int64)
        before = np.cumsum(lengths) - lengths
        places = np.array([place for _, place in members], np.int64)
        first = np.searchsorted(places, places)
        columns = [
            pa.array([piece.doc for piece, _ in members], id_kind),
            pa.array([piece.start for piece, _ in members], pa.int64()),
            pa.array(lengths),
            pa.array([crc32(piece.ids.tobytes()) for piece, _ in members], pa.int64()),
            pa.array([piece.total for piece, _ in members], pa.int64()),
            pa.array(places),
            pa.array(before - before[first]),
        ]
        if with_ids:
            ids = np.concatenate([piece.ids for piece, _ in members]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(np.append(before, len(ids)), pa.int32()), pa.array(ids)))
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        sequence = TaskContext.get().partitionId() * PARTITION_SEQUENCES
        full: list[list[Piece]] = []
        pieces: list[Piece] = []
        held, id_kind = 0, pa.int64()
        for part in batches:
            id_kind = part.schema.field("doc_id").type
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                ids = encoder.encode(text.as_py() or "")
                ids = np.append(ids, end_id).astype("<u4")
                piece = Piece(doc, 0, ids, len(ids))
                while len(piece.ids) >= window:
                    head, piece = piece.cut(window)
                    full.append([head])
                if len(piece.ids):
                    pieces.append(piece)
                held += len(ids)
                if held > GROUP_TOKENS:
                    packed, pieces = pack_group(pieces, window, most_padding)
                    yield rows(full + packed, sequence, id_kind)
                    sequence += len(full) + len(packed)
                    full, held = [], sum(len(piece.ids) for piece in pieces)
        packed, rest = pack_group(pieces, window, most_padding)
        if packed := full + packed + [rest] * bool(rest):
            yield rows(packed, sequence, id_kind)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
