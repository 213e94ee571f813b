"""The whole path from documents to sequences, and transcript parsing."""

from collections import Counter

import pytest

import corpus_pipeline
from candlewick.llm import lines
from candlewick.llm.fingerprints import fingerprint_documents
from candlewick.llm.mixing import mixed_documents
from candlewick.llm.sharding import shard_rows
from candlewick.llm.transcripts import learn_roles, parse_transcripts
from candlewick.session import stored
from corpus_pipeline import STAGES, one_of_each_group, without_line_blocks


def test_stages_follow_one_another(spark, documents):
    docs, kept = documents, []
    for _, stage in STAGES:
        docs = stage(spark, docs, "").cache()
        kept.append(Counter(row.doc_id for row in docs.collect()))
    assert not {600, 601, 602, 603, 605} & kept[0].keys() and {300, 200} <= kept[0].keys()
    assert kept[1].keys() <= kept[0].keys() and 300 in kept[1]
    assert sum(300 <= doc < 325 for doc in kept[2]) < 10 and max(kept[2].values()) == 1
    assert kept[3].keys() <= kept[2].keys() and max(kept[3].values()) <= 3
    assert kept[4].keys() == kept[3].keys()


def test_one_document_of_a_group_stays(spark, documents):
    left = {row.doc_id for row in one_of_each_group(spark, documents, "").collect()}
    assert {600, 601, 602} <= left and not {401, 402, 403, 404} & left


def test_line_stage_stores_its_texts_once(spark, documents, monkeypatch):
    with_texts = []

    def noted(df, name):
        with_texts.extend([name] * ("text" in df.columns))
        return stored(df, name)

    monkeypatch.setattr(corpus_pipeline, "stored", noted)
    monkeypatch.setattr(lines, "stored", noted)
    without_line_blocks(spark, documents, "").collect()
    assert with_texts == ["numbered-documents"]


def test_rows_that_share_a_number_or_have_none(spark):
    text = "made up words that stand in one line of a text that comes three times"
    rows = [(None, text, None, None, None), (1, text, "en", "b", 9), (1, text, "en", "a", 9), (2, None, None, None, None), (2, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted((row.doc_id, row.text or "") for row in one_of_each_group(spark, docs, "").collect()) == [(1, text), (2, ""), (2, "")]
    assert without_line_blocks(spark, docs, "").count() == 5
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), "").collect() == []


@pytest.mark.parametrize("change", [lambda docs: mixed_documents(docs, [2, 1]), shard_rows, fingerprint_documents])
def test_columns_with_names_of_helpers_stay(spark, change):
    names = "col doc_key copies row words key cell tie rank ring_cell ring_tie ring_rank sketch_words mix_key first last".split()
    docs = spark.createDataFrame([(i, f"text {i}", f"s{i % 2}", *names) for i in range(20)], ["doc_id", "text", "source", *names])
    found = change(docs)
    assert found.columns[: len(docs.columns)] == docs.columns
    assert {row[3 : 3 + len(names)] for row in found.collect()} == {tuple(names)}


def test_transcripts(spark):
    """The chats are made up for the test."""
    turn = "array<struct<role: string, text: string>>"
    chats = [
        (i, [("user", f"User: is {i} prime?"), ("assistant", f"Bot: That depends.\nIt has {i} parts."), ("user", "User: why?")])
        for i in range(40)
    ]
    model = learn_roles(spark.createDataFrame([*chats, (99, None)], f"conv_id long, turns {turn}"))
    texts = [(1, "User: what now?\nBot: Nothing.\nReally nothing.\nUser: fine"), (2, None), (3, ""), (None, "User: a?\nBot: b"), (4, "User:\nBot: b\nx\nUser: c")]
    found = {row.conv_id: row for row in parse_transcripts(spark.createDataFrame(texts, "conv_id long, transcript string"), model).collect()}
    assert [tuple(x) for x in found[1].turns] == [("user", "what now?"), ("assistant", "Nothing.\nReally nothing."), ("user", "fine")]
    assert found[1].rendered.startswith("<|user|>\nwhat now?<|end|>\n<|assistant|>\nNothing.")
    assert [tuple(x) for x in found[4].turns] == [("user", ""), ("assistant", "b\nx"), ("user", "c")]
    assert found[2].turns is None and found[3].turns == [] and len(found[None].turns) == 2
