import random

import pytest

WORDS = ["the", "of", "and", "Änderung", "price", "日本", "close", "open", "bar", "signal", "éte"]


def made_up_text(rng: random.Random, words: int) -> str:
    """Invented words with mixed white space between them."""
    found = [rng.choice(WORDS) + str(rng.randrange(400)) * rng.randrange(2) for _ in range(words)]
    return "".join(word + rng.choice([" ", " ", " ", "  ", "\n", "\t"]) for word in found)


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """Made-up documents: exact and near copies, shared passages, nulls, empty and very long texts, repeated rows."""
    rng = random.Random(5)
    rows = [(i, made_up_text(rng, rng.choice([3, 8, 40, 90, 200])), "en", f"s{i % 4}", 0) for i in range(120)]
    passage = made_up_text(rng, 60)
    rows += [(200 + i, made_up_text(rng, 50) + passage + made_up_text(rng, 30), "en", "s1", 0) for i in range(12)]
    base = made_up_text(rng, 150).split(" ")
    for i in range(25):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10_000)}"
        rows.append((300 + i, " ".join(words), "de", "s2", 0))
    rows += [(400 + i, rows[7][1], None, None, None) for i in range(5)]
    block = "".join(f"line number {i} of a block\n" for i in range(40))
    rows += [(500 + i, f"{made_up_text(rng, 20)}\n{block}{made_up_text(rng, 20)}", "en", "s3", 0) for i in range(6)]
    rows += [(600, None, None, None, None), (601, "", "en", "s0", 0), (602, " \n\t ", "en", "s0", 0), (603, "x", "en", "s0", 0)]
    rows += [(604, passage + made_up_text(rng, 20_000) + passage, "en", "s0", 0), (605, "aaaa " * 3000, "en", "s0", 0)]
    rows += [(606, "ab" * 2000, "en", "s0", 0), (607, "q" + "ab" * 300, "en", "s0", 0)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id long, text string, lang string, source string, n_chars long")
