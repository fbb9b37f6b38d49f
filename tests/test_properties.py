"""Properties on random small inputs: searches equal a plain in-memory search, pair scores equal a
direct computation, and results do not depend on how the input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starling.operators import graph
from tests.test_graph import brute_distances, brute_hits

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

adjacency_lines = st.lists(
    st.tuples(st.integers(0, 12), st.lists(st.integers(0, 12), max_size=5)), min_size=1, max_size=14)


def as_text(lines):
    return " / ".join(" ".join(str(x) for x in [node, *nbrs]) for node, nbrs in lines)


@SETTINGS
@given(lines=adjacency_lines, source=st.integers(0, 12), target=st.integers(0, 12), depth=st.integers(1, 4))
def test_search_equals_plain_search(spark, lines, source, target, depth):
    df = spark.createDataFrame([(n, v) for n, v in lines], "node_id bigint, neighbors array<bigint>")
    edges = graph.to_edges(df)
    index = graph.edge_index(edges, edges_per_task=2)
    text = as_text(lines)
    dist, _ = brute_distances(text, source, depth)
    got = sorted(tuple(r) for r in graph.separation_distances(edges, source, depth, index).collect())
    assert got == sorted(dist.items())
    assert [tuple(r) for r in graph.degrees_of_separation(edges, source, target, depth, index).collect()] == [
        (source, target, *brute_hits(text, source, target, depth))]


ratings = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 8), st.sampled_from([0.0, 1.0, 2.5, 3.0, 5.0, 10.0])),
                   min_size=1, max_size=40)
