"""The trie of conversation prefixes against one built turn by turn. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from hourbook.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, path_a string, block int"


def expected_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * words
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items()
    )


def found_trie(frame) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in frame.collect())


def test_trie_matches_one_built_turn_by_turn(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CHUNK", 3)
    rng = random.Random(7)
    rows, conversations = [], defaultdict(list)
    for conv_id in range(60):
        for turn in range(rng.choice([1, 2, 3, 8, 9, 16, 17, 40])):
            role, text = rng.choice("ua"), rng.choice(["yes", "no  way", "", None]) if turn < 12 else "go on"
            rows.append((conv_id, turn or None, role if turn else None, text, "x", 1))
            conversations[conv_id].append((role if turn else "", text or ""))
    rows.append((None, 1, "u", "belongs to no conversation", "x", 1))
    rng.shuffle(rows)
    got = conversation_trie.prefix_trie(conversation_trie.number_turns(spark.createDataFrame(rows, SCHEMA)))
    assert found_trie(got) == expected_trie(conversations)


def test_turns_of_equal_number_repeated_rows_and_silent_conversations(spark):
    rows = [(5, 1, "u", "b"), (5, 1, "a", "z"), (5, 1, "u", "b"), (6, 1, "a", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    everyone = spark.createDataFrame([(5,), (6,), (6,), (-1,)], "conv_id long")
    got = conversation_trie.prefix_trie(conversation_trie.number_turns(turns), everyone)
    assert found_trie(got) == expected_trie({5: [("a", "z"), ("u", "b"), ("u", "b")], 6: [("a", "z")], -1: []})
    assert conversation_trie.prefix_trie(conversation_trie.number_turns(turns.limit(0))).collect() == []
