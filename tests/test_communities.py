"""Communities: planted groups are found again, and the modularity is that of the division."""

import random
from collections import Counter

import pytest
from pyspark.sql import Observation

from starling.operators import communities
from tests.helpers import rows


def modularity(edges, of):
    links = [(a, b) for a, b in edges if a != b]
    strength = Counter(of[v] for link in links for v in link)
    inside = sum(of[a] == of[b] for a, b in links)
    return inside / len(links) - sum((k / (2 * len(links))) ** 2 for k in strength.values())


def test_planted_groups(spark):
    """Five made-up groups of 12; nine of ten appearances are inside a group."""
    rng = random.Random(6)
    edges = []
    for _ in range(900):
        a = rng.randrange(60)
        b = rng.choice([v for v in range(60) if v % 5 == a % 5]) if rng.random() < 0.9 else rng.randrange(60)
        edges.append((a + 2**40, b + 2**40))
    frame = spark.createDataFrame([*edges, (7, 7)], "src long, dst long")
    found = communities.character_communities(frame)
    of = dict(rows(found.members))
    assert of == {**{v + 2**40: v % 5 + 2**40 for v in range(60)}, 7: 7}
    assert found.modularity == pytest.approx(modularity(edges, of))
    again = communities.character_communities(frame.repartition(5))
    assert dict(rows(again.members)) == of and again.modularity == found.modularity


def test_few_links(spark):
    frame = spark.createDataFrame([(1, 2), (3, 3)], "src long, dst long")
    assert dict(rows(communities.character_communities(frame).members)) == {1: 1, 2: 1, 3: 3}
    alone = communities.character_communities(frame.filter("src = dst"))
    assert rows(alone.members) == [(3, 3)] and alone.modularity == 0
    assert communities.character_communities(frame.limit(0)).members.count() == 0


def test_large_tables_do_not_pass_through_the_driver(spark):
    """A search takes many steps, and each would send them again."""
    links = communities.appearance_links(spark.createDataFrame([(1, 2), (2, 3), (4, 5)], "src long, dst long"))
    state = links.groupBy("a").agg({"w": "sum"}).toDF("node", "strength").selectExpr("node", "node AS community", "strength")
    moved = communities._moved(links, state, 6, 0, Observation("moves"), large=True)
    assert moved.count() == 5 and "Broadcast" not in moved._jdf.queryExecution().executedPlan().toString()
