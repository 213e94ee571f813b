"""The conversation trie against a trie built in memory."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from candlewick.llm import trie
from candlewick.llm.queries import trie_nodes


def in_memory(turns: list[tuple], others: list) -> set[tuple]:
    """All nodes of the trie, by walking every conversation."""
    talks = defaultdict(list, {conv: [] for conv in others})
    for conv, turn, role, text, _ in turns:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(turn[2:] for turn in sorted(talk)) for conv, talk in talks.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[: depth - 1]].add(path[:depth])

    def owner(node):
        return min((conv for conv in members[node] if conv is not None), default=None)

    def below(node):
        own = 0 if not node else (len(members[node]) - 1) * len(node[-1][1].split())
        found = [below(child) for child in children[node]]
        return own + sum(saved for saved, _ in found), sum(leaves for _, leaves in found) or 1

    nodes = set()
    for node, convs in list(members.items()):
        saved, leaves = below(node)
        ends = ",".join(str(conv) for conv in sorted(conv for conv in convs if conv is not None and paths[conv] == node))
        parent = owner(node[:-1]) if node else None
        nodes.add((owner(node), len(node), parent, len(convs), len(children[node]), leaves, saved, sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.fixture(scope="module")
def talks() -> tuple[list[tuple], list]:
    """Made-up chats: many begin alike, one opening is very common, some are copies, cut short, odd or without turns."""
    rng = random.Random(4)
    turns = []
    for conv in range(400):
        opening = 0 if conv % 3 == 0 else rng.randrange(1, 40)
        for turn in range(rng.randrange(1, 7)):
            said = f"opening {opening} line {turn}" if rng.random() < 0.8 else f"own words of {conv}"
            turns.append((conv * 7, turn, "user" if turn % 2 == 0 else "assistant", said, "x"))
    turns += [(9000, None, None, None, "x"), (9000, 1, "user", "", "x"), (9001, None, "", "", None), (9002, 0, "user", "a b", "x")]
    turns += [(9002, 0, "user", "a b", "x"), (None, 0, "user", "opening 0 line 0", "x"), (None, 1, "user", "alone", "x")]
    turns += [(9003, turn, "user", f"long talk {turn}", "x") for turn in range(3000)]
    turns += [(9004, turn, "user", f"long talk {turn}", "x") for turn in range(400)]
    return turns, [9002, 9100, 9101]


@pytest.mark.parametrize(("counters", "many"), [(None, None), (1 << 15, 20)])
def test_nodes_equal_those_in_memory(spark, talks, monkeypatch, counters, many):
    """Also with a sketch that proves little, and with the lookup for very common nodes."""
    if counters:
        monkeypatch.setattr(trie, "MOST_COUNTERS", counters)
        monkeypatch.setattr(trie, "MANY_MEMBERS", many)
        monkeypatch.setattr(trie, "NUMBERS_AT_ONCE", 50)
    turns, others = talks
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, node string")
    found = trie_nodes(trie.conversation_trie(rows, spark.createDataFrame([(x,) for x in others], "conv_id long"))).collect()
    monkeypatch.undo()
    assert {tuple(row) for row in found if row.depth < 800} == {row for row in in_memory(cut(turns), others) if row[1] < 800} and len(found) > 3000


def cut(turns: list[tuple]) -> list[tuple]:
    """Leave out the end of the very long talk, which would nest too deep in memory."""
    return [turn for turn in turns if turn[0] != 9003 or turn[1] < 800]


def test_conversations_without_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie_nodes(trie.conversation_trie(empty)).collect() == []
    (root,) = trie_nodes(trie.conversation_trie(empty, spark.createDataFrame([(5,), (3,)], "conv_id long"))).collect()
    assert (root.conv_id, root.depth, root.parent_conv_id, root.n_convs, root.n_leaves) == (3, 0, None, 2, 1)
    assert root.ends_sha256 == sha256(b"3,5").hexdigest()
