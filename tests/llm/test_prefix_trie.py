"""The trie of conversations against one built from whole sequences."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from linklytics.llm import prefix_trie


def whole_trie(conversations):
    """Nodes of conv_id -> [(role, text), ...] by their sequences of turns."""
    members = defaultdict(list)
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        parts = [below(c) for c in children[node]]
        return (sum(p[0] for p in parts) or 1, sum(p[1] for p in parts) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0))

    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), *below(node),
                   hashlib.sha256(",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(node)))).encode()).hexdigest())
                  for node, m in members.items())


def found(table, ids=None):
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie.conversation_trie(table, ids).collect())


TURNS = "conv_id bigint, turn int, role string, text string, depth int, shard int, high string"


def test_equals_the_trie_of_whole_sequences(spark, monkeypatch):
    # Made-up chat turns.
    rng = random.Random(2)
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", 150)
    said = [("user", "Hi"), ("user", "Hello"), ("bot", "Hi"), ("", "漢字 …"), ("user", "")]
    talks = {c: [rng.choices(said, [9, 2, 1, 1, 1])[0] for _ in range(rng.randint(1, 7))] for c in range(-20, 200)}
    talks |= {c: [("user", "Hi"), ("bot", "the same")] for c in range(300, 360)} | {500: [rng.choice(said) for _ in range(90)]}
    rows = [(c, i if i else None, r or None, t or None, 1, 2, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, 2, "x")], TURNS).repartition(5)
    empty = spark.createDataFrame([(c,) for c in (-99, 7, 700, 701)], "conv_id bigint")
    assert found(table, empty) == whole_trie(talks | {-99: [], 700: [], 701: []})


def test_few_and_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert found(none) == []
    assert found(none, spark.createDataFrame([(5,), (3,)], "conv_id bigint")) == whole_trie({5: [], 3: []})
    # A repeated row is a repeated turn; turns with the same number have one order in every conversation.
    tied = [(c, 1, "user", t, 1, 2, "x") for c, order in ((1, "ab"), (2, "ba")) for t in order] + [(3, 1, "user", "a", 1, 2, "x")] * 2
    nodes = found(spark.createDataFrame(tied, TURNS))
    assert [(n[0], n[1], n[3]) for n in nodes if n[1] == 2] == [(1, 2, 2), (3, 2, 1)]


def test_every_digest_has_its_own_slot():
    rng = np.random.default_rng(1)
    high, low = rng.integers(0, 40, (2, 5000)).astype(np.uint64)      # many digests share a word, and many occur again
    slots = prefix_trie.Slots(high, low)
    at = slots.find(high, low)
    assert len(slots) == len(set(zip(high.tolist(), low.tolist()))) == len(set(at.tolist())) == at.max() + 1
