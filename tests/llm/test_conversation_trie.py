"""Shared beginnings against a tree built from whole conversations in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from outletlens.llm import conversation_trie
from outletlens.llm.conversation_trie import shared_beginnings
from outletlens.llm.radix_tree import Node, insert

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute_force(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for start in members:
        if start:
            below[start[:-1]].append(start)

    def leaves(start):
        return sum(map(leaves, below[start])) or 1

    def saved(start):
        own = (len(members[start]) - 1) * len(start[-1][1]) if start else 0
        return own + sum(map(saved, below[start]))

    return sorted(
        (ids[0], len(start), members[start[:-1]][0] if start else -1, len(ids), len(below[start]), leaves(start),
         saved(start), hashlib.sha256(",".join(
             str(c) for c in ids if conversations[c] == start).encode()).hexdigest())
        for start, ids in members.items())


@pytest.mark.parametrize("per_tree", [20_000, 9])
def test_equals_tree_in_memory(spark, monkeypatch, per_tree):
    monkeypatch.setattr(conversation_trie, "SEQUENCES_PER_TREE", per_tree)
    draw = random.Random(5)
    # Made-up turns: few different ones, so that conversations share beginnings of all lengths.
    turns = [("user", "a"), ("assistant", "bb"), ("user", ""), ("", "ééé"), ("assistant", "x" * 5000)]
    conversations = {i: tuple(draw.choices(turns, k=draw.randrange(6))) for i in range(120)}
    conversations[500] = (turns[1],) * 300
    rows = [(c, i, role or None, text or None, "extra") for c, said in conversations.items()
            for i, (role, text) in enumerate(said)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = shared_beginnings(spark.createDataFrame(rows, SCHEMA), ids).fillna({"parent_conv_id": -1})
    assert sorted(map(tuple, found.collect())) == brute_force(conversations)


def test_odd_rows(spark):
    rows = [(1, 5, "user", "b", ""), (1, None, "user", "a", ""), (1, 5, "user", "b", ""), (None, 0, "user", "a", "")]
    found = shared_beginnings(spark.createDataFrame(rows, SCHEMA))
    assert [r["depth"] for r in found.orderBy("depth").collect()] == [0, 1, 2, 3]
    assert shared_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_radix_tree_nodes_grow(spark):
    root = Node(b"")
    keys = [bytes([a, b, 7]) for a in (0, 9) for b in range(256)] + [b"\x00", b"\x00\x05"]
    random.Random(1).shuffle(keys)
    for number, key in enumerate(keys):
        insert(root, key, number)
    found, todo = {}, [(b"", root)]
    while todo:
        start, node = todo.pop()
        if node.value is not None:
            found[start + node.path] = node.value
        todo += [(start + node.path, child) for child in node.below()]
    assert found == {key: number for number, key in enumerate(keys)}
