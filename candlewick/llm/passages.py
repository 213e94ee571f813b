"""Removal of long word passages that repeat anywhere, located by phrase automata.

Recurring passages are confirmed word by word.  Each share of them is compiled
into an Aho-Corasick automaton, through which the text of all documents around
the same anchors is streamed to locate every occurrence.  In an automaton each
word is one letter, so its size follows the number of words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.llm.stretches import Marks, Stretch, covered, marks_from_hashes, without_repeats
from candlewick.llm.words import gram_hashes, row_sums, word_table

#: Words whose hash makes an anchor.
ANCHOR_WORDS = 6

#: Letters are code points from here on, above the surrogates.
FIRST_LETTER = 0xE000

#: Stands for every word that occurs once, as no repeated passage holds it.
ONCE = " "


class RepeatedPhrases:
    """Finds windows of ``window`` words that occur more than once."""

    def __init__(self, window: int):
        self.window = window
        self.part = min(ANCHOR_WORDS, window)

    def mark(self, texts: pa.Array) -> Marks:
        words = word_table(texts)
        return marks_from_hashes(gram_hashes(words.hashes(), self.part), words.first, self.window, self.part)

    def cutter(self, texts: pa.Array) -> Callable[[int, int, int], bytes]:
        words = word_table(texts)
        text, bounds = words.joined()

        def cut(row: int, begin: int, end: int) -> bytes:
            first = words.first[row]
            return text[bounds[first + begin] : bounds[first + end] - 1].tobytes()

        return cut

    def compare(self, groups: list[list[Stretch]]) -> Iterator[tuple[Stretch, list[tuple[int, int]]]]:
        stretches = [x for group in groups for x in group if len(group) > 1 or x.copies > 1]
        words = [x.text.split(b" ") for x in stretches]
        times: Counter[bytes] = Counter()
        for x, own in zip(stretches, words, strict=True):
            times.update(own * min(x.copies, 2))
        recurring = (word for word, n in times.items() if n > 1)
        letters = {word: chr(FIRST_LETTER + i) for i, word in enumerate(recurring)}
        written = ["".join([letters.get(word, ONCE) for word in own]) for own in words]
        automaton = self.compiled(written, [x.copies for x in stretches])
        if automaton:
            for stretch, text in zip(stretches, written, strict=True):
                found = [(end + 1 - length, end + 1) for end, length in automaton.iter(text)]
                if found:
                    yield stretch, found

    def compiled(self, written: list[str], copies: list[int]) -> ahocorasick.Automaton | None:
        """An automaton of the passages that consist of recurring windows."""
        parts = [(part, times) for text, times in zip(written, copies, strict=True) for part in text.split(ONCE)]
        counts: Counter[str] = Counter()
        for text, times in parts:
            for at in range(len(text) - self.window + 1):
                counts[text[at : at + self.window]] += times
        automaton = ahocorasick.Automaton()
        for text, _ in parts:
            begin = None
            for at in range(len(text) - self.window + 2):
                recurs = at + self.window <= len(text) and counts[text[at : at + self.window]] > 1
                if recurs and begin is None:
                    begin = at
                elif not recurs and begin is not None:
                    automaton.add_word(text[begin : at + self.window - 1], at + self.window - 1 - begin)
                    begin = None
        if not len(automaton):
            return None
        automaton.make_automaton()
        return automaton


def without_words(texts: pa.Array, ranges: pa.Array) -> dict[str, pa.Array]:
    """The words outside of the ranges, joined by one space, with counts and a digest."""
    words = word_table(texts)
    gone = covered(ranges, words.first)
    text, bounds = words.joined()
    kept = text[np.repeat(~gone, np.diff(bounds))]
    ends = np.append(0, np.cumsum(np.where(gone, 0, np.diff(bounds))))[words.first].tolist()
    left = [kept[begin : max(begin, end - 1)].tobytes() for begin, end in zip(ends, ends[1:], strict=False)]
    nulls = texts.is_null().to_pylist()
    return {
        "text": pa.array([None if null else x.decode() for x, null in zip(left, nulls, strict=True)], pa.string()),
        "n_words": pa.array(words.counts.astype(np.int64)),
        "n_removed": pa.array(row_sums(gone, words.first).astype(np.int64)),
        "kept_sha256": pa.array([sha256(x).hexdigest() for x in left], pa.string()),
    }


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` (doc_id, text) without the words of repeated passages.

    A word is removed if it lies in ``window`` consecutive words that also
    start anywhere else, in the same or another row; all windows are judged on
    the input.  ``text`` becomes the other words joined by one space, and
    ``n_words``, ``n_removed`` and ``kept_sha256`` (of the new text) are added.

    A null text stays null and has no words.  Repeated rows repeat each other's
    passages, so both lose them.  Other columns are kept, but those with the
    names of new ones are replaced; an empty table stays empty.
    """
    return without_repeats(
        docs, RepeatedPhrases(window), without_words, "n_words long, n_removed long, kept_sha256 string"
    )
