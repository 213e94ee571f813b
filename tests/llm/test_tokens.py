"""Token ids against the tokenizer libraries, and their way back to bytes."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm import tokens
from candlewick.llm.bpe import decode_tokens, encode_texts
from candlewick.llm.packing import pack_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", chr(0x3000), "a", "b", "'s", "'", "1", "!", "日", "é", "<|endoftext|>", "\r\n", " " * 4]


def test_parts_give_the_ids_of_the_whole(monkeypatch):
    """With small parts, made-up texts are cut at many places."""
    monkeypatch.setattr(tokens, "PART_CHARS", 20)
    monkeypatch.setattr(tokens, "LONG_RUN", 4)
    monkeypatch.setattr(tokens, "LONG_WHITE", re.compile(tokens.LONG_WHITE.pattern.replace("10000", "4")))
    ranks, listed, known = tokens.rank_encoder(RANKS), tokens.text_encoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(80)))
        assert ranks.encode(text).tolist() == ranks.split.encode_ordinary(text)
        assert listed.encode(text).tolist() == known.encode(text, add_special_tokens=False).ids


def test_round_trip_of_odd_rows(spark):
    texts = ["", None, "plain words", " " * 1_200_000 + "x", "x" + "\n" * 1_100_000, "no space" * 40_000, "日本 é \U0001f600", "日本 é \U0001f600"]
    rows = [(i if i else None, text, "old", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, `odd name` int")
    found = decode_tokens(encode_texts(docs, RANKS), RANKS).withColumn("same", F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"))
    found = {row[2]: row for row in found.select("same", F.size("ids"), "`odd name`", "doc_id").collect()}
    assert len(found) == len(rows) and all(row.same for row in found.values())
    assert found[0][1] == found[1][1] == 0 and found[0].doc_id is None and found[6][1] == found[7][1] > 0
    assert encode_texts(docs.limit(0), RANKS).collect() == []


def test_ids_cut_within_a_character(spark):
    ids = tokens.rank_encoder(RANKS).encode("\U0001f9ff").tolist()
    rows = [(1, ids[:1]), (2, None), (3, [])]
    found = {row.doc_id: row.decoded for row in decode_tokens(spark.createDataFrame(rows, "doc_id long, ids array<int>"), RANKS).collect()}
    assert "\U0001f9ff".encode().startswith(bytes(found[1])) and found[2] is None and found[3] == b""


@pytest.mark.parametrize("text", [" " * 1_200_000 + "x", "a " * 300_000])
def test_packing_of_very_long_texts(spark, text):
    found = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), VOCABULARY, with_ids=False)
    total = len(Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids) + 1
    assert found.agg(F.sum("length"), F.max("doc_tokens")).first() == (total, total)
