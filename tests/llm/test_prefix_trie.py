"""The trie of conversation openings against a plain dictionary, on chats that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from lexispark.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, name string, size int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    parents = {node[:-1] for node in members if node}
    for node, convs in members.items():
        if node:
            children[node[:-1]] += 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in parents
            saved[node[:depth]] += (len(convs) - 1) * words
    found = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def chats(deepest: int, count: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats that often go on from the opening of an earlier one."""
    draw = random.Random(seed)
    found: dict[int, list[tuple[str, str]]] = {}
    for c in draw.sample(range(-50, 1000), count):
        opening = list(draw.choice(list(found.values()))) if found and draw.random() < 0.7 else []
        opening = opening[:draw.randint(0, len(opening))]
        more = draw.choice([0, 0, 1, 2, draw.randint(0, deepest)])
        found[c] = (opening + [(draw.choice(["user", "assistant", ""]), draw.choice(["", "ok", "two  words", "a\nb c", "é x"])) for _ in range(more)])[:deepest]
    return found


def rows(spark, conversations):
    flat = [(c, None if i == 0 else i, role or None, text or None, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(flat)
    return spark.createDataFrame(flat, SCHEMA), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize(("deepest", "count"), [(1, 5), (2, 20), (4, 60), (7, 80), (21, 80)])
def test_equals_a_plain_trie(spark, deepest, count):
    made = chats(deepest, count, deepest)
    assert {tuple(r) for r in conversation_trie(*rows(spark, made)).collect()} == plain_trie(made)


def test_no_conversations_and_only_silent_ones(spark):
    turns, ids = rows(spark, {3: [("user", "hi")], 2: []})
    assert conversation_trie(turns.where("false")).count() == 0
    assert {tuple(r) for r in conversation_trie(turns.where("false"), ids).collect()} == plain_trie({3: [], 2: []})


def test_repeated_turns_count_each(spark):
    turns, _ = rows(spark, {1: [("user", "hi"), ("user", "hi")]})
    twice = turns.unionByName(turns).selectExpr("conv_id", "1 as turn", "role", "text")
    assert {tuple(r) for r in conversation_trie(twice).collect()} == plain_trie({1: [("user", "hi")] * 4})
