"""The tree of shared openings on made-up conversations, compared with grouping every opening."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from starling.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def nodes(conversations):
    """(conv_id, depth) -> the other columns, for conversations as lists of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
    return {(min(ids), len(path)): (
        min(members[path[:-1]]) if path else None, len(ids), len(children[path]), leaves[path], saved[path],
        hashlib.sha256(",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path)).encode()).hexdigest())
        for path, ids in members.items()}


def found(spark, conversations):
    rows = [(conv, t, role, text) for conv, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    sequences = prefix_tree.turn_sequences(spark.createDataFrame(rows, SCHEMA))
    empty = [(conv, []) for conv, turns in conversations.items() if not turns]
    sequences = sequences.union(spark.createDataFrame(empty, sequences.schema))
    got = prefix_tree.prefix_nodes(sequences).collect()
    out = {(r.conv_id, r.depth): tuple(r)[2:] for r in got}
    assert len(out) == len(got)
    return out


@pytest.mark.parametrize("shard_turns", [10**6, 40])
def test_equals_grouping_every_opening(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", shard_turns)
    rng = random.Random(shard_turns)
    said = [("user", "é" * i) for i in range(4)] + [("", ""), ("u", "ser")]
    conversations = {10 * i + 7: [rng.choice(said) for _ in range(rng.randrange(6))] for i in range(150)}
    conversations |= {5000 + i: [said[1], said[2], said[3]] for i in range(80)}  # copies
    conversations |= {9000: said * 60, 9001: said * 60 + said[:1], 3: [("user", "x" * 50_000)]}
    assert found(spark, conversations) == nodes(conversations)


def test_order_nulls_and_no_rows(spark):
    rows = [(1, 5, "b", "later"), (1, None, None, None), (1, 2, "a", "x"), (2, 0, "", ""), (2, 1, "a", "x")]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_tree.prefix_nodes(prefix_tree.turn_sequences(turns)).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (1, 3): 1}
    assert prefix_tree.prefix_nodes(prefix_tree.turn_sequences(turns.limit(0))).count() == 0


def test_packed_trie_finds_every_sequence():
    rng = np.random.default_rng(3)
    lengths = rng.integers(0, 7, 500)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    turns = rng.integers(0, 40, offsets[-1])
    trie = prefix_tree.DoubleArrayTrie(turns, offsets)
    reached = {}
    for depth, alive, cells in trie.walk():
        for i, cell in zip(alive.tolist(), cells.tolist()):
            reached.setdefault(cell, set()).add(tuple(turns[offsets[i]:offsets[i] + depth]))
    assert all(len(prefixes) == 1 for prefixes in reached.values())
    assert len(reached) == len({p for prefixes in reached.values() for p in prefixes})
    assert len(trie.check) < 8 * len(reached)
