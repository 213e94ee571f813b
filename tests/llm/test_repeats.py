"""Removal of repeated passages, byte strings and line blocks against brute force."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from candlewick.llm.lines import remove_repeated_lines
from candlewick.llm.passages import RepeatedPhrases, remove_repeated_passages
from candlewick.llm.stretches import Stretch
from candlewick.llm.suffixes import deep_shallow_order, remove_repeated_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated(sequences: list, window: int) -> list[list[bool]]:
    """Flags of the elements covered by windows that start twice or more in all sequences."""
    starts = Counter(s[i : i + window] for s in sequences for i in range(len(s) - window + 1))
    flags = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - window + 1):
            if starts[s[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        flags.append(gone)
    return flags


def test_passages_equal_brute_force(documents, corpus):
    words = [tuple(WORD.findall(row[1] or "")) for row in corpus]
    want = {}
    for row, own, gone in zip(corpus, words, repeated(words, 35), strict=True):
        kept = " ".join(word for word, out in zip(own, gone, strict=True) if not out)
        want[row[0]] = len(own), sum(gone), sha256(kept.encode()).hexdigest()
    found = remove_repeated_passages(documents).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, row.kept_sha256) for row in found} == want
    assert len(found) == len(corpus)
    assert {row.doc_id for row in found if row.text is None} == {600}


def test_byte_strings_equal_brute_force(documents, corpus):
    texts = [(row[1] or "").encode() for row in corpus]
    want = {}
    for row, own, gone in zip(corpus, texts, repeated(texts, 400), strict=True):
        kept = bytes(byte for byte, out in zip(own, gone, strict=True) if not out)
        spans = sum(out and not before for out, before in zip(gone, [False, *gone], strict=False))
        want[row[0]] = len(own), sum(gone), spans, sha256(kept).hexdigest()
    found = remove_repeated_bytes(documents).collect()
    assert {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) for row in found} == want


def test_common_phrase_among_very_many_words():
    """More different words around one anchor than there are letters."""
    passage = b" ".join(b"shared%d" % i for i in range(40))
    texts = [b" ".join([b"w%d-%d" % (i, j) for j in range(60_000)] + [passage]) for i in range(20)]
    group = [Stretch(text, 0, 1, []) for text in texts]
    found = list(RepeatedPhrases(35).compare([group]))
    assert len(found) == 20 and {places[0] for _, places in found} == {(60_000, 60_040)}


def test_suffix_order_is_sorted_order():
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(300)]
    texts += [b"x" * 90 + text for text in texts] + [b"y" * n for n in range(60, 140)]
    assert [texts[i] for i in deep_shallow_order(texts)] == sorted(texts)


def test_line_blocks(documents, corpus):
    found = {row.doc_id: row for row in remove_repeated_lines(documents).collect()}
    texts = {row[0]: row[1] for row in corpus}
    assert found.keys() == texts.keys()
    assert found[600].text is None and found[601].text == "" and found[602].text == texts[602]
    assert found[500].text == texts[500] and found[500].lang == "en"
    for copy in range(501, 506):
        assert found[copy].n_removed >= 30
        own = [line for line in texts[copy].split("\n") if not line.startswith("line number")]
        assert [line for line in found[copy].text.split("\n") if not line.startswith("line number")] == own
    for row in found.values():
        if row.text is not None and not row.n_removed:
            assert row.text == texts[row.doc_id]
        if row.text:
            assert row.n_lines == len(texts[row.doc_id].removesuffix("\n").split("\n"))


def test_short_line_blocks_in_different_texts(spark):
    """Made-up texts that share blocks of two to five lines, in the middle and at the end."""
    rng = random.Random(8)
    blocks = [[f"shared {i} line {j}" for j in range(2 + i % 4)] for i in range(60)]
    rows, want = [], {}
    for i, block in enumerate(blocks):
        for copy in range(3):
            before, after = ([f"own {i} {copy} {side} {j}" for j in range(rng.randrange(1, 6))] for side in "ab")
            after = after if copy != 1 else []
            end = "\n" * (i % 2)
            rows.append((3 * i + copy, "\n".join(before + block + after) + end))
            want[3 * i + copy] = "\n".join(before + block * (copy == 0) + after) + end, len(block) * (copy > 0)
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {row.doc_id: (row.text, row.n_removed) for row in found} == want


def test_final_line_break_and_empty_lines(spark):
    rows = [(1, "a\n\nb\n\nown"), (2, "first\na\n\nb\n"), (3, "a\n\nb\n\nlast"), (None, "a\nb"), (4, "a\n\nb")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.text for row in found} == {1: rows[0][1], 2: "first\n", 3: "last", None: "a\nb", 4: ""}


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes, remove_repeated_lines])
def test_odd_tables(spark, remove):
    schema = "doc_id long, text string, n_removed int, ranges string"
    assert remove(spark.createDataFrame([], schema)).collect() == []
    text = "\n".join(f"made up line {i}" for i in range(200))
    rows = remove(spark.createDataFrame([(None, text, 1, "r"), (None, text, 1, "r"), (1, None, 2, None)], schema)).collect()
    assert sorted(str(row.ranges) for row in rows) == ["None", "r", "r"]
    assert sum(row.n_removed > 0 for row in rows) == (1 if remove is remove_repeated_lines else 2)
