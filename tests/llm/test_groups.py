"""Near duplicates, mixing, sharding, packing, fingerprints and quality rules on made-up rows."""

import os
import re
from collections import defaultdict
from itertools import combinations
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from candlewick.llm import fingerprints, jaccard
from candlewick.llm.components import components
from candlewick.llm.jaccard import near_duplicates
from candlewick.llm.mixing import mix_sources
from candlewick.llm.packing import best_fit, pack_documents
from candlewick.llm.quality import judge_documents
from candlewick.llm.queries import vocabulary_file
from candlewick.llm.sharding import shard_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set:
    words = WORD.findall("".join(x.lower() if x.isascii() else x for x in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes: list, edges: list) -> dict:
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_near_duplicates_equal_brute_force(documents, corpus):
    sets = {row[0]: shingles(row[1]) for row in corpus}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    label = smallest_reachable(list(sets), edges)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates(documents).collect()}
    assert found == {doc: (len(own), label[doc]) for doc, own in sets.items()}


def test_near_copies_are_not_compared_all_with_all(spark, monkeypatch):
    """The copies are made up: all low documents contain their text, but are too long for a link."""
    base = [f"w{i}" for i in range(250)]
    rows = [(i, " ".join(base + [f"other{i}x{k}" for k in range(120)])) for i in range(120)]
    copies = range(1000, 1120)
    rows += [(i, " ".join([*base, f"edit{i}", "end"])) for i in copies]
    compared = []

    def counted(pairs, sets):
        compared.append(pairs.count())
        return verified(pairs, sets)

    verified = jaccard.verified
    monkeypatch.setattr(jaccard, "verified", counted)
    found = {row.doc_id: row.component_id for row in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i for i in range(120)} | dict.fromkeys(copies, 1000)
    assert sum(compared[1:]) < 4 * len(copies)


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (9, 9), (5, 3)]
    found = {row.node: row.component for row in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(101, 161), 100) | {7: 3, 5: 3}


def test_mix_meets_targets(documents, corpus):
    rows = mix_sources(documents, [5, 2, 1]).collect()
    sizes = {row[0]: len(WORD.findall(row[1] or "")) for row in corpus}
    assert {row.doc_id: row.size for row in rows} == sizes
    taken, target, size = defaultdict(int), {}, {}
    for row in rows:
        assert 0 <= row.copies <= 3
        taken[row.source] += row.copies * row.size
        target[row.source], size[row.source] = row.target, row.source_size
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for source, wanted in target.items():
        assert wanted <= 3 * size[source] + 1e-6
        spare = [row.size for row in rows if row.source == source and row.size and row.copies == int(wanted / size[source])]
        assert abs(taken[source] - wanted) <= min(spare, default=0) / 2 or taken[source] > wanted
        assert taken[source] - wanted <= max(row.size for row in rows if row.source == source) / 2
    assert sorted(rows) == sorted(mix_sources(documents.repartition(7), [5, 2, 1]).collect())


def test_targets_stop_at_limit(spark):
    rows = [(1, "a b", "a"), (2, "c " * 100, "b"), (3, None, "c"), (4, "d " * 50, None)]
    found = {row.doc_id: row.target for row in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), [5, 2, 1]).collect()}
    assert found[1] == 6 and found[3] == 0
    assert found[2] / found[4] == pytest.approx(2 / 5)


def test_shards(documents, spark):
    rows = shard_rows(documents.withColumn("shard", F.lit("old"))).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert len(slots) == 16 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    one = {row.doc_id: row.shard for row in rows}
    more = {row.doc_id: row.shard for row in shard_rows(spark.range(20_000).withColumnRenamed("id", "doc_id"), shards=17).collect()}
    less = {row.doc_id: row.shard for row in shard_rows(spark.range(20_000).withColumnRenamed("id", "doc_id")).collect()}
    assert sum(more[doc] != less[doc] for doc in less) < 0.5 * len(less)
    assert one.keys() == {row.doc_id for row in documents.collect()}
    same = spark.createDataFrame([(None, "x")] * 40, "doc_id long, text string")
    assert len(set(shard_rows(same).select("shard", "slot").collect())) == 40


def test_best_fit_takes_the_tightest_window():
    from candlewick.llm.packing import Piece

    pieces = [Piece(i, 0, [0] * size, size) for i, size in enumerate([70, 60, 50, 40, 30, 25, 5])]
    assert [[len(x.ids) for x in own] for own in best_fit(pieces, 100)] == [[70, 30], [60, 40], [50, 25, 5]]


def test_packing_keeps_every_token(documents, corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_file())
    texts = {row[0]: row[1] or "" for row in corpus} | {-1: "<|endoftext|> a  b", -2: "it's  x　 \n y"}
    more = documents.sparkSession.createDataFrame([(-1, texts[-1]), (-2, texts[-2])], "doc_id long, text string")
    rows = pack_documents(documents.select("doc_id", "text").union(more), vocabulary_file()).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.length == len(row.ids)
        assert row.ids_crc32 == crc32(b"".join(x.to_bytes(4, "little") for x in row.ids))
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc, text in texts.items():
        own = sorted(pieces[doc], key=lambda row: row.start)
        assert [x for row in own for x in row.ids] == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert [row.start for row in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
    for own in sequences.values():
        own.sort(key=lambda row: row.offset)
        assert [row.offset for row in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert own[-1].offset + own[-1].length <= 1024


def test_fingerprints_estimate_resemblance(documents, corpus):
    sketched = fingerprints.fingerprint_documents(documents)
    text = fingerprints.fingerprint(F.col("sketch"))
    rows = sketched.select("doc_id", text.alias("text"), (fingerprints.sketch_of(text) == F.col("sketch")).alias("same")).collect()
    assert all(row.same for row in rows) and len(rows) == len(corpus)
    wanted = {row[0]: row[1] for row in corpus}
    base = sketched.filter("doc_id = 300").select(F.col("sketch").alias("other"))
    near = sketched.crossJoin(base).select(
        "doc_id",
        fingerprints.resemblance(F.col("sketch"), F.col("other")).alias("alike"),
        fingerprints.containment(F.col("sketch"), F.col("other")).alias("inside"),
        fingerprints.distinct_shingles(F.col("sketch")).alias("count"),
    )
    for row in near.collect():
        own, other = shingles(wanted[row.doc_id]), shingles(wanted[300])
        assert row.alike == pytest.approx(len(own & other) / len(own | other), abs=0.15)
        assert row["count"] == pytest.approx(len(own), rel=0.35)
        if not own:
            assert row.inside == 1


def test_merged_sketch_is_that_of_the_whole(spark):
    parts = [" ".join(f"w{i}" for i in range(begin, begin + 200)) for begin in range(0, 800, 196)]
    rows = spark.createDataFrame([("a", text) for text in parts] + [("b", None)], "name string, text string")
    merged = fingerprints.merge_sketches(fingerprints.fingerprint_documents(rows), "sketch", "name").collect()
    whole = spark.createDataFrame([(" ".join(f"w{i}" for i in range(984)),)], "text string")
    assert [row.sketch for row in merged] == [fingerprints.fingerprint_documents(whole).first().sketch]


def test_quality_figures_and_verdicts(documents, corpus):
    found = {row.doc_id: row for row in judge_documents(documents).collect()}
    for doc, text, *_ in corpus:
        words, row = WORD.findall(text or ""), found[doc]
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        again = {i + k for own in windows.values() if len(own) > 1 for i in own for k in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert not (row.kept and row.base_failed)
    assert found[300].kept and found[300].text == dict((row[0], row[1]) for row in corpus)[300]


def test_junk_is_rejected(spark):
    """The junk is made up for the test."""
    prose = "An ordinary sentence about the weather with several different words in it and more to come later."
    rows = [(0, prose), (1, prose.upper()), (2, prose.replace(" ", "*** ")), (3, prose.replace(" ", " | "))]
    rows += [(4, " ".join(word for word in prose.split() for _ in range(2)))]
    kept = judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).filter("kept").collect()
    assert [row.doc_id for row in kept] == [0]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, size int")
    for job in (near_duplicates, shard_rows, judge_documents, fingerprints.fingerprint_documents):
        assert job(empty).collect() == []
    assert mix_sources(empty, [1]).collect() == []
    assert pack_documents(empty, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect() == []
