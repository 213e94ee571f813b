"""Removal of long byte strings that repeat anywhere, by deep-shallow suffix sorting.

Suffixes that start at the same anchor are sorted by what follows it:
multikey quicksort up to a shallow depth, then blind tries for suffixes that
still agree.  Neighbours in that order share the most text to the right; an order by
the text before the anchor gives what they share to the left.  Both together
are the repeated string around the anchor.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.llm.stretches import Marks, Stretch, covered, marks_from_hashes, without_repeats
from candlewick.llm.words import keys, mix, row_sums, text_bytes

#: Bytes whose hash makes an anchor, as a power of two.
ANCHOR_POWER = 5

#: Depth to which suffixes are sorted by quicksort, in steps of so many bytes.
SHALLOW = 64
STEP = 8

#: Character after the end of a text; sorts before all others.
END = -1


def common_prefix(left: bytes, right: bytes) -> int:
    """Number of equal bytes at the start of both."""
    size = min(len(left), len(right))
    apart = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (apart.bit_length() + 7) // 8


class BlindTrie:
    """Orders strings with long common prefixes, reading each of them about once.

    An inner node keeps only the depth at which its strings part, and a child
    for each byte there.  To insert, go down by those bytes alone to some leaf,
    compare with it in full, and branch off at the depth where they differ.
    """

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.root: tuple[int, dict] | list[int] | None = None

    def byte(self, text: bytes, depth: int) -> int:
        return text[depth] if depth < len(text) else END

    def insert(self, own: int) -> None:
        text = self.texts[own]
        if self.root is None:
            self.root = [own]
            return
        path, node = [], self.root
        while isinstance(node, tuple):
            path.append(node)
            depth, children = node
            node = children.get(self.byte(text, depth)) or next(iter(children.values()))
        other = self.texts[node[0]]
        depth = common_prefix(text, other)
        if depth == len(text) == len(other):
            node.append(own)
            return
        above = [step for step in path if step[0] <= depth]
        if above and above[-1][0] == depth:
            above[-1][1][self.byte(text, depth)] = [own]
            return
        below = path[len(above)] if len(above) < len(path) else node
        branch = depth, {self.byte(other, depth): below, self.byte(text, depth): [own]}
        if above:
            above[-1][1][self.byte(text, above[-1][0])] = branch
        else:
            self.root = branch

    def order(self) -> Iterator[int]:
        nodes = [self.root]
        while nodes:
            node = nodes.pop()
            if isinstance(node, tuple):
                nodes += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                yield from node or ()


def deep_shallow_order(texts: list[bytes], depth: int = 0) -> list[int]:
    """The places of ``texts`` in sorted order; all agree up to ``depth``."""
    ordered: list[int] = []
    todo = [(list(range(len(texts))), depth)]
    while todo:
        group, at = todo.pop()
        if len(group) < 2:
            ordered += group
        elif at - depth >= SHALLOW:
            trie = BlindTrie(texts)
            for own in group:
                trie.insert(own)
            ordered += trie.order()
        else:
            pivot = texts[group[len(group) // 2]][at : at + STEP]
            parts: tuple[list[int], list[int], list[int]] = [], [], []
            for own in group:
                key = texts[own][at : at + STEP]
                parts[(key >= pivot) + (key > pivot)].append(own)
            todo += [(parts[2], at), (parts[1], at + STEP if len(pivot) == STEP else at + SHALLOW), (parts[0], at)]
    return ordered


def repeats_at_anchor(lefts: list[bytes], rights: list[bytes], window: int) -> Iterator[tuple[int, int, int]]:
    """Repeated strings around one anchor: (text, bytes to the left, bytes to the right).

    ``lefts`` are the texts before the anchor, read backwards.  Neighbours in
    the order of ``rights`` are joined to sets, those that share most first.  Each member
    of the smaller set is put among the larger one by its left text; only the
    members next to it there can share more with it than others do.
    """
    order = deep_shallow_order(rights)
    rank = [0] * len(lefts)
    for place, own in enumerate(deep_shallow_order(lefts)):
        rank[own] = place
    at_rank = dict(zip(rank, range(len(lefts)), strict=True))
    shared = [common_prefix(rights[a], rights[b]) for a, b in zip(order, order[1:], strict=False)]
    longest = max(map(len, lefts))
    sets = [[rank[own]] for own in order]
    home = list(range(len(order)))

    def find(place: int) -> int:
        while home[place] != place:
            home[place] = home[home[place]]
            place = home[place]
        return place

    for join in sorted(range(len(shared)), key=lambda i: -shared[i]):
        right = shared[join]
        if right + longest < window:
            return
        small, large = sorted((find(join), find(join + 1)), key=lambda place: len(sets[place]))
        members = sets[large]
        for own in sets[small]:
            at = bisect_left(members, own)
            for other in members[max(0, at - 1) : at + 1]:
                left = common_prefix(lefts[at_rank[own]], lefts[at_rank[other]])
                if left + right >= window:
                    yield at_rank[own], left, right
                    yield at_rank[other], left, right
            members.insert(at, own)
        home[small] = large
        sets[small] = []


class RepeatedBytes:
    """Finds strings of ``window`` bytes that occur more than once."""

    def __init__(self, window: int):
        self.window = window
        self.power = min(ANCHOR_POWER, window.bit_length() - 1)

    def mark(self, texts: pa.Array) -> Marks:
        data, bounds = text_bytes(texts)
        hashes = keys(256, seed=21)[data]
        for power in range(self.power):
            left, right = keys(2, seed=22 + power)
            span = 1 << power
            hashes = hashes[:-span] * left + (hashes[span:] ^ (hashes[span:] >> np.uint64(29))) * right
        return marks_from_hashes(mix(hashes), bounds, self.window, 1 << self.power)

    def cutter(self, texts: pa.Array) -> Callable[[int, int, int], bytes]:
        data, bounds = text_bytes(texts)
        return lambda row, begin, end: data[bounds[row] + begin : bounds[row] + end].tobytes()

    def compare(self, groups: list[list[Stretch]]) -> Iterator[tuple[Stretch, list[tuple[int, int]]]]:
        for group in groups:
            for stretch in group:
                if stretch.copies > 1:
                    yield stretch, [(0, len(stretch.text))]
            if len(group) > 1:
                lefts = [x.text[: x.place][::-1] for x in group]
                rights = [x.text[x.place :] for x in group]
                for own, left, right in set(repeats_at_anchor(lefts, rights, self.window)):
                    yield group[own], [(group[own].place - left, group[own].place + right)]


def without_bytes(texts: pa.Array, ranges: pa.Array) -> dict[str, pa.Array]:
    """The bytes outside of the ranges, with counts and a digest."""
    data, bounds = text_bytes(texts)
    gone = covered(ranges, bounds)
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    firsts = bounds[:-1][np.diff(bounds) > 0]
    begins[firsts] = gone[firsts]
    kept = data[~gone]
    ends = np.append(0, np.cumsum(~gone))[bounds].tolist()
    left = [kept[begin:end].tobytes() for begin, end in zip(ends, ends[1:], strict=False)]
    nulls = texts.is_null().to_pylist()
    return {
        "text": pa.array(
            [None if null else x.decode(errors="ignore") for x, null in zip(left, nulls, strict=True)], pa.string()
        ),
        "n_bytes": pa.array(np.diff(bounds)),
        "n_removed": pa.array(row_sums(gone, bounds).astype(np.int64)),
        "n_spans": pa.array(row_sums(begins, bounds).astype(np.int64)),
        "kept_sha256": pa.array([sha256(x).hexdigest() for x in left], pa.string()),
    }


def remove_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """``docs`` (doc_id, text) without repeated strings of ``window`` UTF-8 bytes or more.

    A byte is removed if it lies in ``window`` bytes that also start anywhere
    else, in the same or another row; all strings are judged on the input.
    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept_sha256`` of the remaining bytes.  ``text`` becomes these bytes
    without characters that were cut in two.

    A null text stays null and counts as empty.  Repeated rows repeat each
    other, so both lose their text if it is long enough.  Other columns are
    kept, but those with the names of new ones are replaced; an empty table
    stays empty.
    """
    return without_repeats(
        docs,
        RepeatedBytes(window),
        without_bytes,
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    )
