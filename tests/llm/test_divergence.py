"""The source audit against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from candlewick.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_counting(rows: list[tuple]) -> set[tuple]:
    """Every figure from its definition, word by word and pair by pair."""
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((x or "" for x in row[:3]) for row in rows):
        words = TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text))
        counts[lang, source].update(words)
        docs[lang].update(set(words))
        sources[lang].add(source)
    found = set()
    for lang, own in sources.items():
        known = sorted(word for word, n in docs[lang].items() if n >= 3)
        total = Counter()
        for source in own:
            total += counts[lang, source]

        def shares(count, known=known):
            size = sum(count[word] for word in known) + len(known)
            return {word: 1 + 10**9 * (count[word] + 1) // size for word in known}

        all_shares, of = shares(total), {source: shares(counts[lang, source]) for source in own}
        for source in own:
            p = of[source]
            pairs = [(-sum((p[w] - of[x][w]) ** 2 // of[x][w] for w in known), x.encode(), x) for x in own if x != source]
            higher = [w for w in known if counts[lang, source][w] and p[w] > all_shares[w]]
            terms = [(-((p[w] - all_shares[w]) ** 2 // all_shares[w]), w.encode(), w) for w in higher]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                found |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return found


def test_audit_equals_counting(spark, corpus):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrst" for b in ["", "Ü", "x", "日", "zz", "q"]]
    rows = [row[1:4] for row in corpus] + [(None, "fr", "s1"), ("only rare words", "fr", None), ("", "it", "s1")]
    for i in range(300):
        text = " ".join(rng.choices(words, [1 / (1 + (j + 7 * (i % 6)) % 120) for j in range(120)], k=rng.randrange(60)))
        rows.append((text.replace("a", "A") + ", 12x'y-Z", "es", f"s{i % 6}" if i % 11 else None))
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, source string, item string, value int")
    found = divergence.audit_sources(docs.repartition(4)).collect()
    assert {tuple(row) for row in found} == by_counting(rows) and len(found) == len({tuple(row) for row in found}) > 400


def test_audit_of_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def summed(batches) -> Counter:
    """The last columns of all rows, added up by the others; those that count keep their own total."""
    found = Counter()
    for batch in batches:
        for row in batch.to_pylist():
            *key, value = row.values()
            found[tuple(key[:3]), "last"] += value
            found[tuple(key[:3]), "before"] += key[3] if len(key) > 3 else 0
    return Counter({key: value for key, value in found.items() if value})


def test_small_limits_change_no_sum(monkeypatch):
    """Long texts in parts, tables passed on early and small trees give the same totals."""
    texts = ["one two, three Two " * 9, "x" * 50, None, "three,one "]
    docs = pa.RecordBatch.from_pydict({"lang": ["a", "a", "b", "a"], "source": ["s", "t", "s", "s"], "text": [x and x.encode() for x in texts]})
    item = [{"place": place, "share": 900 + 70 * place, "missing": 10 + place} for place in range(4)]
    patterns = [(lang, [item[i] for i in places], len(places)) for lang in "ab" for places in ([0], [0, 1], [0, 1, 3], [0, 2], [1, 3], [1, 2, 3])]
    rows = pa.RecordBatch.from_pylist([dict(zip(["lang", "pattern", "words"], row, strict=True)) for row in patterns])
    counted, corrected = summed(divergence.count_words([docs])), summed(divergence.tree_corrections([rows]))
    assert counted[("a", "s", "two"), "before"] == 18 and counted[("a", "s", "three"), "last"] == 2 and corrected
    for name, value in {"PART_BYTES": 5, "HELD_WORDS": 1, "TREE_NODES": 2}.items():
        monkeypatch.setattr(divergence, name, value)
    assert summed(divergence.count_words([docs, docs.slice(0, 0)])) == counted
    assert summed(divergence.tree_corrections([rows])) == corrected
