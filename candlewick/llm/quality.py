"""Quality rules as a short-circuit cascade.

A rule looks at a column of texts and tells which to reject.  A document is
kept if no rule rejects it, so the order of rules doesn't matter for the
result, only for the time: each rule sees the documents that the rules before
it let pass.  The order is estimated on a bounded sample, where each rule's
time and rejections are measured; next comes the rule that rejects most of the
remaining documents per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.llm.words import SPACES, Words, gram_hashes, keys, repeated, row_sums, run_hashes, slices, within_rows, word_table

#: Documents that the order of rules is estimated on; the verdicts cover all.
SAMPLE_DOCUMENTS = 1_000

Rule = Callable[[pa.Array], np.ndarray]


def byte_set(letters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(letters.encode())] = True
    return found


SYMBOLS = byte_set("#*$%&|<>")
CAPITALS = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SMALL = byte_set("abcdefghijklmnopqrstuvwxyz")
LINE_KEYS = np.where(byte_set("\n"), np.uint64(0), keys(256, seed=5))


def repeated_words(words: Words, length: int = 5) -> np.ndarray:
    """Words of each row that lie in a window of ``length`` words found twice or more in it."""
    grams = gram_hashes(words.hashes(), length)
    inside = np.flatnonzero(within_rows(words.first, length))
    again, _ = repeated(grams[inside], words.rows[inside])
    covered = np.zeros(len(words.starts), bool)
    for shift in range(length):
        covered[inside[again] + shift] = True
    return row_sums(covered, words.first)


def repeated_lines(words: Words) -> np.ndarray:
    """Lines of each row that hold a word and equal an earlier line."""
    begins = np.union1d(words.bounds[:-1], np.flatnonzero(words.data == 0x0A) + 1)
    begins = begins[begins < len(words.data)]
    hashes = run_hashes(words.data, begins, LINE_KEYS)
    filled = np.diff(np.searchsorted(words.starts, np.append(begins, len(words.data)))) > 0
    begins, hashes = begins[filled], hashes[filled]
    rows = np.searchsorted(words.bounds, begins, "right") - 1
    _, later = repeated(hashes, rows)
    return np.bincount(rows[later], minlength=len(words.bounds) - 1)


def text_figures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of whole texts; all 0 for null."""
    words = word_table(texts)
    data, bounds = words.data, words.bounds
    return {
        "n_words": words.counts,
        "word_chars": row_sums(~SPACES[data] & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": row_sums(SYMBOLS[data], bounds),
        "n_dup_lines": repeated_lines(words),
        "n_repeat_words": repeated_words(words),
    }


def too_many_symbols(texts: pa.Array) -> np.ndarray:
    """More than one symbol for ten words."""
    words = word_table(texts)
    return 10 * row_sums(SYMBOLS[words.data], words.bounds) > words.counts


def mostly_capitals(texts: pa.Array) -> np.ndarray:
    """More than 30% of the ASCII letters are capitals."""
    words = word_table(texts)
    capitals = row_sums(CAPITALS[words.data], words.bounds)
    return 7 * capitals > 3 * row_sums(SMALL[words.data], words.bounds)


def odd_word_lengths(texts: pa.Array) -> np.ndarray:
    """Words of under 2 or over 15 characters on average."""
    words = word_table(texts)
    chars = row_sums(~SPACES[words.data] & ((words.data & 0xC0) != 0x80), words.bounds)
    return (chars < 2 * words.counts) | (chars > 15 * words.counts)


def mostly_repeated_lines(texts: pa.Array) -> np.ndarray:
    """Three lines or more, and over 30% of all, equal an earlier line."""
    words = word_table(texts)
    lines = row_sums(words.data == 0x0A, words.bounds) + 1
    copies = repeated_lines(words)
    return (copies >= 3) & (10 * copies > 3 * lines)


def stuttered_words(texts: pa.Array) -> np.ndarray:
    """More than 30% of the words equal the word before."""
    words = word_table(texts)
    hashes, rows = words.hashes(), words.rows
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    return 10 * row_sums(same, words.first) > 3 * words.counts


RULES: dict[str, Rule] = {
    "symbols": too_many_symbols,
    "capitals": mostly_capitals,
    "word_lengths": odd_word_lengths,
    "repeated_lines": mostly_repeated_lines,
    "stuttered_words": stuttered_words,
}


def rule_order(sample: pa.Array, rules: dict[str, Rule]) -> list[str]:
    """Rules by rejections per second among the sample's documents that are left."""
    rejected, seconds = {}, {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected[name] = rule(sample)
        seconds[name] = time.perf_counter() - began
    left, order = np.ones(len(sample), bool), []
    while len(order) < len(rules):
        rest = [name for name in rules if name not in order]
        best = max(rest, key=lambda name: ((rejected[name] & left).sum() + 1e-3) / max(seconds[name], 1e-9))
        order.append(best)
        left &= ~rejected[best]
    return order


def cascade(texts: pa.Array, rules: list[Rule], alive: np.ndarray) -> np.ndarray:
    """Which of the ``alive`` texts pass all rules; each rule sees only those that passed before."""
    alive = alive.copy()
    for rule in rules:
        left = np.flatnonzero(alive)
        if not len(left):
            break
        alive[left[rule(texts.take(pa.array(left)))]] = False
    return alive


def judge_documents(docs: DataFrame, rules: dict[str, Rule] | None = None, least_words: int = 10) -> DataFrame:
    """All columns of ``docs`` (text) with text figures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or over 20% of the
    words in repeated five-word windows.  ``kept``: not failed, and passed by
    every rule.  A null or empty text has no words and fails.  Repeated rows
    get equal verdicts; an empty table stays empty.  Columns with the names of
    the new ones are replaced.
    """
    rules = RULES if rules is None else rules
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = docs.drop(*figures, "base_failed", "kept")
    sample = docs.filter("text is not null").select("text").limit(SAMPLE_DOCUMENTS).toArrow().column("text").combine_chunks()
    sample = sample if isinstance(sample, pa.Array) else pa.concat_arrays(sample.chunks or [pa.array([], pa.string())])
    ordered = [rules[name] for name in rule_order(sample, rules)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                found = text_figures(texts)
                failed = (found["n_words"] < least_words) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
                new = [pa.array(found[name].astype(np.int64)) for name in figures]
                new += [pa.array(failed), pa.array(cascade(texts, ordered, ~failed))]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=[*names, *figures, "base_failed", "kept"])

    names = docs.columns
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    added = "".join(f", {name} long" for name in figures)
    return docs.mapInArrow(run, f"{fields}{added}, base_failed boolean, kept boolean")
