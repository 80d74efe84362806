"""The conversation trie against one that is built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ferryline.llm import prefix_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, held in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(held) - 1) * len(node[-1][1].split()) if node else 0
    return {(min(held), len(node), min(members[node[:-1]]) if node else None, len(held), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, held in members.items()}


# Made-up chat turns: few different ones, so that conversations share their beginnings.
def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(5)
    chats = {i: [(rng.choice(["user", ""]), rng.choice(["hi there", "", "one two three"])) for _ in range(rng.randrange(5))] for i in range(60)}
    chats[60] = [("user", f"turn {i}") for i in range(70)]  # a long chain, with a fork in it
    chats[61] = chats[60][:40] + [("user", "another")]
    return chats | {i: [("user", "copied"), ("user", "twice")] for i in range(100, 130)}


@pytest.mark.parametrize(("stretch", "many"), [(4096, 10_000), (8, 3)])
def test_trie_equals_brute_force(spark, monkeypatch, stretch, many):
    monkeypatch.setattr(trie, "STRETCH", stretch)
    monkeypatch.setattr(trie, "MANY_CHILDREN", many)
    monkeypatch.setattr(trie, "IDS_AT_ONCE", 16)
    chats = made_up_conversations()
    rows = [(c, i if i else None, role or None, text or None, "x", "y") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "x", "y"))
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert found.columns == COLUMNS
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_trie(chats)


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
