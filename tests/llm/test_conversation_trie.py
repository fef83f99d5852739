"""The trie of shared turns against a brute-force trie, on chats made up for the tests."""

import hashlib
import random

import pytest

from headwater.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs int"


def brute_force(rows, turnless=()):
    turns = {c: [] for c in turnless}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(own)) for c, own in turns.items()}
    members = {}
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(c)
    out = []
    for node, own in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[:-1] == n for m in members)
        ends = ",".join(str(c) for c in sorted(own) if len(paths[c]) == len(node))
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children(node),
            sum(children(n) == 0 for n in subtree),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in subtree if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


@pytest.fixture
def chats():
    chance = random.Random(4)
    rows = []
    for conv_id in range(60):
        for turn in range(chance.choice([1, 2, 3, 5])):
            rows.append((conv_id, turn, chance.choice(["user", None]), chance.choice(["a b", "", None, "c  d\ne"]), 0))
    rows += [(70 + k, t, "user", "the same", 0) for k in range(20) for t in range(3)]
    rows += [(100, t, "user", f"turn {t}", 0) for t in range(70)] + [(101, t, "user", f"turn {t}", 0) for t in range(66)]
    rows += [(102, None, "user", "first", 0), (102, -4, "user", "then", 0), (None, 1, "user", "no key", 0)]
    return rows + [(103, 1, "user", "twice", 0)] * 2


@pytest.mark.parametrize("shard_turns", [1 << 20, 40])
def test_nodes_equal_brute_force_however_conversations_are_cut(spark, chats, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    turns = spark.createDataFrame(chats, SCHEMA)
    turnless = spark.createDataFrame([(5,), (200,), (201,)], "conv_id long")
    got = conversation_trie.shared_turns_report(turns, turnless).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(chats, [5, 200, 201])


def test_tables_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.shared_turns_report(none).count() == 0
    only = conversation_trie.shared_turns_report(none, spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == brute_force([], [3])
