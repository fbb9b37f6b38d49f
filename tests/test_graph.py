"""Breadth-first searches on small hand-made graphs, compared with a plain in-memory search."""

from collections import deque

import pytest

from starling.operators import graph
from tests.conftest import duck_over
from tests.helpers import adjacency_df, rows


def brute_distances(text, source, max_depth):
    adj = {}
    for part in text.split("/"):
        ids = [int(x) for x in part.split()]
        if ids:
            adj.setdefault(ids[0], []).extend(ids[1:])
    dist, queue = {source: 0}, deque([source])
    while queue:
        u = queue.popleft()
        if dist[u] == max_depth:
            continue
        for v in adj.get(u, []):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist, adj


def brute_hits(text, source, target, max_depth):
    dist, adj = brute_distances(text, source, max_depth)
    if target not in dist:
        return (None, 0)
    d = dist[target]
    if d == 0:
        return (0, 0)
    return (d, sum(1 for u, vs in adj.items() for v in vs if v == target and dist.get(u) == d - 1))


CASES = [
    ("5306 1 / 1 5306 2 / 2 1 14 / 14 2", (3, 1)),        # chain with back edges
    ("5306 1 2 / 1 14 / 2 14", (2, 2)),                   # two routes
    ("5306 14 14", (1, 2)),                               # repeated edge counts twice
    ("5306 1 / 5306 2 / 2 14", (2, 1)),                   # source on two lines
    ("14 5306", (None, 0)),                               # wrong direction
    ("5306 1 2 / 1 3 / 2 3 / 3 14", (3, 1)),              # diamond: a vertex reached twice is expanded
]


@pytest.mark.parametrize("text,expected", CASES)
def test_degrees_of_separation_cases(spark, text, expected):
    edges = graph.to_edges(adjacency_df(spark, text))
    got = rows(graph.degrees_of_separation(edges, 5306, 14))
    assert got == [(5306, 14, expected[0], expected[1])]
    assert expected == brute_hits(text, 5306, 14, 10)


def chain(n):
    return " / ".join(f"{i} {i + 1}" for i in range(n))


def test_depth_limit_is_inclusive(spark):
    ten = graph.to_edges(adjacency_df(spark, chain(10)))
    eleven = graph.to_edges(adjacency_df(spark, chain(11)))
    assert rows(graph.degrees_of_separation(ten, 0, 10, 10)) == [(0, 10, 10, 1)]
    assert rows(graph.degrees_of_separation(eleven, 0, 11, 10)) == [(0, 11, None, 0)]


def test_source_equals_target(spark):
    edges = graph.to_edges(adjacency_df(spark, "5306 1 / 1 5306"))
    assert rows(graph.degrees_of_separation(edges, 5306, 5306)) == [(5306, 5306, 0, 0)]


def test_diamond_distances_and_levels(spark):
    edges = graph.to_edges(adjacency_df(spark, "5306 1 2 / 1 3 / 2 3 / 3 14"))
    assert sorted(rows(graph.separation_distances(edges, 5306))) == [(1, 1), (2, 1), (3, 2), (14, 3), (5306, 0)]
    assert rows(graph.separation_levels(edges, 5306)) == [(0, 1, 2), (1, 2, 2), (2, 1, 1), (3, 1, 0)]


def test_hub_buckets_do_not_change_answers(spark):
    text = "1 " + " ".join(str(i) for i in range(20, 80)) + " 20 20 / " + " / ".join(
        f"{i} {i + 100} 1" for i in range(20, 80)) + " / 179 14"
    edges = graph.to_edges(adjacency_df(spark, text))
    small = graph.edge_index(edges, edges_per_task=3)
    assert small.hubs.count() > 0
    plain = graph.edge_index(edges)
    for index in (small, plain):
        got = sorted(rows(graph.separation_distances(edges, 1, 10, index)))
        dist, _ = brute_distances(text, 1, 10)
        assert got == sorted(dist.items())
        assert rows(graph.degrees_of_separation(edges, 1, 14, 10, index)) == [(1, 14, 3, 1)]


def test_batch_equals_single_searches(spark):
    text = "5306 1 2 / 1 3 / 2 3 / 3 14 / 14 5306 / 7 7"
    edges = graph.to_edges(adjacency_df(spark, text))
    pairs = [(5306, 14), (14, 3), (3, 5306), (7, 7), (7, 14), (99, 99), (99, 1), (5306, 14)]
    got = sorted(rows(graph.separation_batch(edges, pairs)), key=repr)
    expected = sorted({(s, t, *brute_hits(text, s, t, 10)) for s, t in pairs}, key=repr)
    assert got == expected


def test_many_pairs_in_one_search_leave_no_tables(spark):
    """Ten thousand pairs over a ring of 100 vertices; distances are steps along the ring."""
    before = {t.name for t in spark.catalog.listTables()}
    edges = graph.to_edges(adjacency_df(spark, " / ".join(f"{i} {(i + 1) % 100}" for i in range(100))))
    pairs = spark.range(10_000).selectExpr("id div 100 AS source", "id % 100 AS target")
    got = rows(graph.separation_batch(edges, pairs, 4))
    assert len(got) == 10_000
    for source, target, degrees, hits in got:
        steps = (target - source) % 100
        assert (degrees, hits) == ((steps, int(steps > 0)) if steps <= 4 else (None, 0))
    assert {t.name for t in spark.catalog.listTables()} == before


def test_bucket_count_follows_the_rows(spark):
    assert graph.bucket_count(spark, 10) == 8
    assert graph.bucket_count(spark, 100 * graph.ROWS_PER_BUCKET) == 100


def test_reach_within_hops(spark):
    text = "1 2 / 2 3 / 3 4 / 4 1 / 9 1"
    edges = graph.to_edges(adjacency_df(spark, text))
    got = sorted(rows(graph.reach_within_hops(edges, [1, 9, 42], 2)))
    assert got == [(1, 3, 2), (9, 3, 2), (42, 1, 0)]


def test_report_lines(spark):
    edges = graph.to_edges(adjacency_df(spark, "5306 1 2 / 1 3 / 2 3 / 3 14"))
    lines = [r.line for r in graph.separation_report(edges).orderBy("pos").collect()]
    assert len(lines) == 5 and lines[0].startswith("Level 0: 1 characters")
    assert lines[-1] == "Character 14 is 3 steps away from 5306; 1 edges lead there"


def test_approx_reach_within_ten_percent(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    adjacency = spark.read.parquet(f"{tables_dir}/appearance_lists.parquet")
    est = dict(rows(graph.approx_reach(graph.to_edges(adjacency), adjacency.select("node_id"), 2)))
    con = duck_over(tables_dir)
    exact = dict(con.execute("""
        WITH e AS (SELECT DISTINCT node_id AS src, unnest(neighbors) AS dst FROM appearance_lists),
        nodes AS (SELECT DISTINCT node_id FROM appearance_lists),
        reach AS (
          SELECT node_id AS v, node_id AS w FROM nodes
          UNION SELECT src, dst FROM e WHERE src IN (SELECT node_id FROM nodes)
          UNION SELECT a.src, b.dst FROM e a JOIN e b ON a.dst = b.src WHERE a.src IN (SELECT node_id FROM nodes))
        SELECT v, count(*) FROM reach GROUP BY v""").fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[v] - exact[v]) <= 0.1 * exact[v] for v in exact)


@pytest.mark.parametrize("shared", [1, 3, 256])
def test_reach_however_many_sketches_are_shared(spark, monkeypatch, shared):
    """The most followed vertices' sketches don't travel along edges; the estimates stay the same."""
    monkeypatch.setattr(graph, "SHARED_SKETCHES", shared)
    text = "1 2 3 3 4 / 2 " + " ".join(str(i) for i in range(20, 60)) + " / 3 2 5 / 4 2 4 / 5 1 / 60 2 3 / 20 60 61 / 7"
    lists = adjacency_df(spark, text)
    for k in range(4):
        got = dict(rows(graph.approx_reach(graph.to_edges(lists), lists.select("node_id"), k)))
        assert got == {v: len(brute_distances(text, v, k)[0]) for v in (1, 2, 3, 4, 5, 60, 20, 7)}


def test_searches_share_one_index(spark, scratch):
    """A second search, and one that no longer finds the table in its catalog, use the stored index."""
    text = "1 2 " + " ".join(str(i) for i in range(20, 60)) + " / 2 90 / 90 14"
    edges = graph.to_edges(adjacency_df(spark, text))
    built = []

    def source():
        built.append(1)
        return edges

    root = f"{scratch}/indexes"
    (spark.range(1).write.parquet(f"{root}/interrupted/edges"))
    for turn in range(3):
        index = graph.shared_index(spark, root, source)
        assert rows(graph.degrees_of_separation(edges, 1, 14, 10, index)) == [(1, 14, 3, 1)]
        assert dict(rows(graph.separation_distances(edges, 1, 10, index))) == brute_distances(text, 1, 10)[0]
        if turn:
            index.release()
    assert built == [1]
