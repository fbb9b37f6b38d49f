"""Triangles, cores and landmark distances on small graphs, compared with plain in-memory versions."""

import random
from itertools import combinations

import pytest

from starling.operators import graph, landmarks
from tests.helpers import rows
from tests.test_graph import brute_distances


def neighbours(edges):
    near = {v: set() for e in edges for v in e}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def cores(near):
    left, out, k = {v: set(n) for v, n in near.items()}, {}, 0
    while left:
        v = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[v]))
        out[v] = k
        for u in left.pop(v):
            left[u].discard(v)
    return out


def random_edges(seed):
    rng = random.Random(seed)
    return [(rng.randrange(25), int(rng.paretovariate(0.7)) % 30) for _ in range(120)] + [(7, 7), (40, 40)]


CASES = {"random": random_edges(1), "star": [(0, i) for i in range(1, 60)] + [(5, 6), (6, 7)],
         "complete and tail": list(combinations(range(6), 2)) + [(0, 10), (10, 11)]}


def test_landmark_bounds_hold_for_every_pair(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(20), rng.randrange(24)) for _ in range(45)] + [(30, 31), (30, 31)]
    text = " / ".join(f"{a} {b}" for a, b in edges)
    nodes = sorted({v for e in edges for v in e})
    apart = {v: brute_distances(text, v, 99)[0] for v in nodes}
    frame = spark.createDataFrame(edges, "src long, dst long")
    index = landmarks.landmark_distances(frame, 3)
    degrees = {v: sum(a == v for a, _ in edges) for v in nodes}
    chosen = sorted(nodes, key=lambda v: (-degrees[v], v))[:3]
    expected = {(m, v, apart[m].get(v), apart[v].get(m)) for m in chosen for v in nodes if v in apart[m] or m in apart[v]}
    assert set(rows(index)) == expected
    pairs = spark.createDataFrame([(a, b) for a in [*nodes, 77] for b in [*nodes, 77]], "source long, target long")
    exact = 0
    for source, target, least, most, no_path in rows(landmarks.separation_bounds(index, pairs)):
        d = 0 if source == target else apart.get(source, {}).get(target)
        assert not no_path or d is None
        assert d is None or least <= d and (most is None or d <= most)
        assert most is None or d is not None
        exact += no_path or least == most
    assert exact > len(nodes) ** 2 / 3
    assert landmarks.landmark_distances(frame.limit(0)).count() == 0
    assert graph.to_edges(spark.createDataFrame([], "node_id long, neighbors array<long>")).count() == 0
