"""Importance scores compared with a direct solution of their equations."""

import random

import numpy as np
import pytest

from starling.operators import centrality, graph
from tests.helpers import adjacency_df, rows


def solved(edges):
    nodes = sorted({v for e in edges for v in e})
    at = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for u, _ in edges:
        out[at[u]] += 1
    step = np.zeros((n, n))
    for u, v in edges:
        step[at[v], at[u]] += 1 / out[at[u]]
    step[:, out == 0] = 1 / n
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))))


CASES = {
    "one edge": [(1, 2)],
    "self loop and repeats": [(1, 1), (1, 2), (1, 2), (3, 1)],
    "long chain": [(i, i + 1) for i in range(25)],
    "ring with tail": [(i, (i + 1) % 9) for i in range(9)] + [(0, 100), (100, 101)],
    "hub": [(i, 0) for i in range(1, 200)] + [(0, i) for i in range(1, 50)] + [(0, 0)],
    "random": [(random.Random(i).randrange(40), random.Random(-i - 1).randrange(60)) for i in range(200)],
}


@pytest.mark.parametrize("name", CASES)
def test_scores_solve_their_equations(spark, name):
    edges = CASES[name]
    frame = spark.createDataFrame(edges, "src long, dst long")
    got = dict(rows(centrality.character_importance(frame, index=graph.edge_index(frame, edges_per_task=20))))
    expected = solved(edges)
    assert got.keys() == expected.keys() and sum(got.values()) == pytest.approx(1)
    assert all(got[v] == pytest.approx(expected[v], rel=5e-4) for v in got)


def test_no_edges(spark):
    lists = adjacency_df(spark, "1 / 2")
    assert centrality.character_importance(graph.to_edges(lists)).count() == 0
    assert sorted(rows(centrality.character_importance(graph.to_edges(lists), lists))) == [(1, 0.5), (2, 0.5)]
