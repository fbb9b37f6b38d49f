"""Co-appearance graph: edges, degrees, breadth-first searches and neighbourhood sketches.

The graph is a directed multigraph exactly as listed: each element of a ``neighbors`` list is one
edge ``node_id -> element``; repeats and self-loops are kept and no reverse edges are implied.

Breadth-first search runs as a driver loop over DataFrames, one level per iteration:

* the edge table is built once, hub vertices' edges are dealt into salts (see
  :func:`edge_index`) and the table is stored bucketed by ``(src, salt)``;
* each level joins only the frontier (the vertices first reached at the previous level) to the
  edges, keeps the vertices not seen before (an anti-join against the visited table, which is
  bucketed on ``(source, node_id)`` so that only the new candidates are shuffled), and is appended
  once to that table in the checkpoint folder, so the plan never grows and a lost executor costs
  at most one level;
* the driver receives one count per level (and, when searching for targets, how many of them that
  level reached) and nothing else; targets are a table, so a search can have very many.

Results are stored before the search's two tables leave the catalog; their files stay in the
checkpoint folder until it is cleared.

Searches from several sources run together, keyed by ``(source, node_id)``.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starling.operators.cleaning import character_names
from starling.operators.summaries import node_degrees
from starling.session import checkpoint_dir
from starling.sources import files, sinks

DEFAULT_EDGES_PER_TASK = 50_000
#: Rows that one bucket, and so one file and one task, of a search's tables should hold.
ROWS_PER_BUCKET = 5_000_000
#: Up to so many vertices are looked up by value, which Spark's Parquet reader turns into skipped rows.
FEW_VERTICES = 10
#: Vertices whose neighbourhood sketches every task gets (about 1 MB), so that they need not travel along edges.
SHARED_SKETCHES = 256


def to_edges(adjacency: DataFrame) -> DataFrame:
    """``src, dst``: one row per list element (repeats and self-loops kept, empty lists give none)."""
    return adjacency.select(F.col("node_id").alias("src"), F.explode("neighbors").alias("dst"))


def in_entries(adjacency: DataFrame) -> DataFrame:
    """``node_id, in_entries``: how many list elements equal each vertex, repeats counted."""
    return (adjacency.select(F.explode("neighbors").alias("node_id"))
            .groupBy("node_id").agg(F.count(F.lit(1)).alias("in_entries")))


def unnamed_characters(adjacency: DataFrame, name_lines: DataFrame) -> DataFrame:
    """``node_id, degree, in_entries`` for characters in the graph without a usable name line."""
    present = (adjacency.select("node_id")
               .union(adjacency.select(F.explode("neighbors").alias("node_id")))
               .distinct())
    named = character_names(name_lines).select("node_id")
    unnamed = present.join(named, "node_id", "left_anti")
    return (unnamed
            .join(node_degrees(adjacency), "node_id", "left")
            .join(in_entries(adjacency), "node_id", "left")
            .select("node_id",
                    F.coalesce(F.col("degree"), F.lit(0)).cast("bigint").alias("degree"),
                    F.coalesce(F.col("in_entries"), F.lit(0)).cast("bigint").alias("in_entries")))


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Buckets for a table of about ``rows`` rows: never fewer than shuffle partitions, or joins
    would shuffle the table, and at most as many as Spark allows."""
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(most, max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_BUCKET)))


@dataclass
class EdgeIndex:
    """Edges prepared for repeated frontier expansion.

    ``edges`` holds ``src, salt, dst``; ``hubs`` holds ``src, buckets`` for vertices whose edges
    are spread over several buckets (one row per such vertex, at most edges / edges_per_task rows).
    One index serves any number of searches; :meth:`release` takes its table out of the catalog.
    """

    edges: DataFrame
    hubs: DataFrame
    name: str
    edge_count: int

    def release(self) -> None:
        self.edges.sparkSession.sql(f"DROP TABLE IF EXISTS {self.name}")


def edge_index(edges: DataFrame, edges_per_task: int = DEFAULT_EDGES_PER_TASK,
               buckets: int | None = None, folder: str | None = None) -> EdgeIndex:
    """Store the edge table bucketed by ``(src, salt)`` for repeated frontier expansion.

    A vertex with more than ``edges_per_task`` out-edges has them dealt into
    ``ceil(out_degree / edges_per_task)`` salts by a hash of the destination, so expanding a hub
    is shared by several tasks instead of landing in one. The table is written once, bucketed on
    ``(src, salt)`` in ``folder``, a new one (by default under the checkpoint folder): every level then
    shuffles only the frontier to the edges' buckets, never the edges themselves. Buckets are sorted by
    ``src``, so that looking up few vertices skips most of each file.
    """
    spark = edges.sparkSession
    name = f"starling_edges_{uuid.uuid4().hex}"
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/{name}"
    hubs = (edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
            .filter(F.col("_out") > edges_per_task)
            .select("src", F.ceil(F.col("_out") / F.lit(edges_per_task)).cast("int").alias("buckets")))
    # Stored first, so the join below sees its real size and is broadcast only when that is small.
    hubs = sinks.write_table(hubs, f"{folder}/hubs")
    salted = (edges.join(hubs, "src", "left")
              .select("src",
                      F.pmod(F.xxhash64("dst"), F.coalesce(F.col("buckets"), F.lit(1))).cast("int").alias("salt"),
                      "dst"))
    edge_count = edges.count()
    n = buckets or bucket_count(spark, edge_count)
    # Hash-partitioning on the bucket columns first gives each write task exactly one bucket, so
    # the table has one file per bucket instead of one per task and bucket.
    (salted.repartition(n, "src", "salt").write.bucketBy(n, "src", "salt").sortBy("src")
     .option("path", f"{folder}/edges").saveAsTable(name))
    return EdgeIndex(spark.table(name), hubs, name, edge_count)


def shared_index(spark: SparkSession, root: str, edges: Callable[[], DataFrame]) -> EdgeIndex:
    """The edge index kept under ``root``, built from ``edges`` by whoever needs it first.

    Later searches, those of other sessions included, use the stored tables. An index counts once its
    ``info`` is complete, so one that was interrupted, or built twice at the same time, does no harm.
    """
    for name in files.list_children(spark, root):
        folder = f"{root}/{name}"
        if files.exists(spark, f"{folder}/info/_SUCCESS"):
            info = spark.read.parquet(f"{folder}/info").first()
            if not spark.catalog.tableExists(info.name):
                spark.sql(f"CREATE TABLE {info.name} (src BIGINT, salt INT, dst BIGINT) USING parquet CLUSTERED BY (src, salt) "
                          f"SORTED BY (src) INTO {info.buckets} BUCKETS LOCATION '{folder}/edges'")
            return EdgeIndex(spark.table(info.name), spark.read.parquet(f"{folder}/hubs"), info.name, info.edge_count)
    source, folder = edges(), f"{root}/{uuid.uuid4().hex}"
    buckets = bucket_count(spark, source.count())
    index = edge_index(source, buckets=buckets, folder=folder)
    sinks.write_table(spark.createDataFrame([(index.name, index.edge_count, buckets)],
                                            "name string, edge_count long, buckets int"), f"{folder}/info")
    return index


def leaving(rows: DataFrame, index: EdgeIndex, vertices: list[int] | None = None) -> DataFrame:
    """Each of ``rows`` (with a ``node_id``) once for every edge that leaves its vertex, with the edge's ``dst``.

    Rows of a vertex whose edges are spread over several buckets go to each of them. When the rows are
    of a few known ``vertices``, only their edges are read.
    """
    edges = index.edges if vertices is None else index.edges.filter(F.col("src").isin(vertices))
    buckets = F.coalesce(F.col("buckets"), F.lit(1))
    keyed = (rows.join(index.hubs, rows["node_id"] == index.hubs["src"], "left")
             .select(*[rows[c] for c in rows.columns], F.explode(F.sequence(F.lit(0), buckets - 1)).alias("salt")))
    return (keyed.join(edges, (keyed["node_id"] == edges["src"]) & (keyed["salt"] == edges["salt"]))
            .select(*[keyed[c] for c in rows.columns], "dst"))


def expand(frontier: DataFrame, index: EdgeIndex, vertices: list[int] | None = None) -> DataFrame:
    """``source, src, dst`` for every edge leaving a frontier vertex (``source, node_id`` rows)."""
    return leaving(frontier, index, vertices).select("source", F.col("node_id").alias("src"), "dst")


def _pair_table(spark: SparkSession, pairs: DataFrame | Iterable[tuple[int, int]]) -> DataFrame:
    """Distinct ``source, target`` rows of a table or a list of pairs, stored once."""
    if not isinstance(pairs, DataFrame):
        pairs = spark.createDataFrame([(int(s), int(t)) for s, t in pairs], "source bigint, target bigint")
    return sinks.materialize(pairs.select("source", "target").distinct(), "pairs")


@dataclass
class Search:
    """Result of a breadth-first search.

    ``visited`` holds ``source, node_id, depth`` for every vertex reached, as one stored table
    partitioned by ``depth`` and bucketed on ``(source, node_id)``; ``depth_count`` is the number
    of non-empty levels.
    """

    visited: DataFrame
    depth_count: int
    name: str

    def release(self) -> None:
        """Take the table of visited vertices out of the catalog."""
        self.visited.sparkSession.sql(f"DROP TABLE IF EXISTS {self.name}")

    def distances(self) -> DataFrame:
        """``source, node_id, distance`` for every vertex reached."""
        return self.visited.select("source", "node_id", F.col("depth").cast("int").alias("distance"))


class _VisitedTable:
    """The search's visited vertices, appended one level at a time to a table partitioned by depth
    and bucketed on ``(source, node_id)`` under the checkpoint folder.

    A level is checked against every earlier one by an anti-join; the bucketed table feeds that
    join bucket by bucket, so only the level's candidates are shuffled, never the visited vertices.
    Reading one level back prunes to its depth partition.
    """

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark = spark
        self.name = f"starling_visited_{uuid.uuid4().hex}"
        self.path = f"{checkpoint_dir(spark).rstrip('/')}/{self.name}"
        self.buckets = buckets

    def append(self, level: DataFrame, depth: int) -> None:
        (level.select("source", "node_id", "wanted", F.lit(depth).cast("int").alias("depth"))
         .write.mode("append").partitionBy("depth")
         .bucketBy(self.buckets, "source", "node_id")
         .option("path", self.path).saveAsTable(self.name))
        self.spark.catalog.refreshTable(self.name)

    def table(self) -> DataFrame:
        return self.spark.table(self.name)


def breadth_first(index: EdgeIndex, sources: DataFrame | Iterable[int], max_depth: int = 10,
                  targets: DataFrame | None = None) -> Search:
    """Search from every source (a list, or a table's ``source`` column) at once, at most ``max_depth`` levels.

    With ``targets`` (distinct ``source, target`` rows), a source stops expanding once all its
    targets are reached, and the search ends when every pair is settled. Visited vertices that are
    targets are marked, so open pairs are found without reading the others. It also stops when no
    source has a frontier left.
    """
    spark = index.edges.sparkSession
    if not isinstance(sources, DataFrame):
        sources = spark.createDataFrame([(int(s),) for s in sources], "source bigint")
    seeds = sinks.materialize(sources.select("source", F.col("source").alias("node_id")).distinct(), "seeds")
    size = seeds.count()
    visited = _VisitedTable(spark, bucket_count(spark, index.edge_count * size))
    visited.append(seeds.withColumn("wanted", F.lit(False)), 0)
    depth_count = 1
    wanted, pending, settled = None, 0, 0
    if targets is not None:
        wanted = targets.filter("source != target").select("source", F.col("target").alias("node_id"))
        pending = wanted.count()
        if not pending:
            return Search(visited.table(), depth_count, visited.name)
    for depth in range(1, max_depth + 1):
        seen = visited.table()
        frontier = seen.filter(F.col("depth") == depth - 1).select("source", "node_id")
        if wanted is not None and (settled or depth == 1):
            still_open = wanted.join(seen.filter("wanted"), ["source", "node_id"], "left_anti").select("source")
            frontier = frontier.join(still_open.distinct(), "source", "left_semi")
        few = None
        if size <= FEW_VERTICES:
            few = [r.node_id for r in frontier.select("node_id").distinct().collect()]
        reached = expand(frontier, index, few).select("source", F.col("dst").alias("node_id")).distinct()
        new = reached.join(seen.select("source", "node_id"), ["source", "node_id"], "left_anti")
        if wanted is None:
            new = new.withColumn("wanted", F.lit(False))
        else:
            new = (new.join(wanted.withColumn("hit", F.lit(True)), ["source", "node_id"], "left")
                   .select("source", "node_id", F.col("hit").isNotNull().alias("wanted")))
        # The level's size and the number of targets it reached are observed while it is written.
        observed = Observation(f"level-{depth}")
        visited.append(new.observe(observed, F.count(F.lit(1)).alias("n"), F.count_if("wanted").alias("hits")), depth)
        level = observed.get
        size = level["n"]
        if not size:
            break
        depth_count += 1
        settled += level["hits"]
        if wanted is not None and settled == pending:
            break
    return Search(visited.table(), depth_count, visited.name)


def _searched(edges: DataFrame, index: EdgeIndex | None, search: Callable[[EdgeIndex], Search],
              result: Callable[[Search], DataFrame]) -> DataFrame:
    """Search ``index``, or one built for this search, and store the result before the tables go."""
    used = index or edge_index(edges)
    found = search(used)
    out = sinks.materialize(result(found), "separation")
    found.release()
    if index is None:
        used.release()
    return out


def separation_distances(edges: DataFrame, source: int = 5306, max_depth: int = 10,
                         index: EdgeIndex | None = None) -> DataFrame:
    """``node_id, distance``: hops from ``source`` to every vertex within ``max_depth``."""
    return _searched(edges, index, lambda used: breadth_first(used, [source], max_depth),
                     lambda search: search.distances().select("node_id", "distance"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def separation_levels(edges: DataFrame, source: int = 5306, max_depth: int = 10,
                      index: EdgeIndex | None = None) -> DataFrame:
    """``depth, frontier_size, edges_scanned``: size of each level and the edges leaving it."""
    return _searched(edges, index, lambda used: breadth_first(used, [source], max_depth),
                     lambda search: level_sizes(search, edges)).orderBy("depth")


def _hits(search: Search, pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """``source, target, degrees, hit_edges`` for each pair, from a finished search."""
    dist = search.distances()
    found = sinks.materialize(pairs.join(dist.withColumnRenamed("node_id", "target"), ["source", "target"], "left")
                              .withColumnRenamed("distance", "degrees"), "pair-distances")
    # From the edges into the targets back to the vertices before them: no task gets a whole level.
    # The pairs are stored, so Spark knows their size and broadcasts them only when they are few.
    into = (edges.join(found.filter(F.col("degrees") > 0), F.col("dst") == F.col("target"))
            .select("source", "target", "degrees", F.col("src").alias("node_id")))
    hits = (into.join(dist, ["source", "node_id"]).filter(F.col("distance") == F.col("degrees") - 1)
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("hit_edges")))
    return (found.join(hits, ["source", "target"], "left")
            .select("source", "target", F.col("degrees").cast("int").alias("degrees"),
                    F.coalesce(F.col("hit_edges"), F.lit(0)).cast("bigint").alias("hit_edges")))


def separation_batch(edges: DataFrame, pairs: DataFrame | Iterable[tuple[int, int]], max_depth: int = 10,
                     index: EdgeIndex | None = None) -> DataFrame:
    """``source, target, degrees, hit_edges`` for many pairs in one search.

    ``pairs`` is a list, or a table with ``source`` and ``target`` for very many.

    ``degrees`` is the hop distance (null beyond ``max_depth`` or unreachable); ``hit_edges`` counts
    edges ``u -> target`` with ``dist(u) = degrees - 1``, repeats counted (0 when not found or
    when source equals target).
    """
    wanted = _pair_table(edges.sparkSession, pairs)
    return _searched(edges, index, lambda used: breadth_first(used, wanted, max_depth, wanted),
                     lambda search: _hits(search, wanted, edges))


def degrees_of_separation(edges: DataFrame, source: int = 5306, target: int = 14, max_depth: int = 10,
                          index: EdgeIndex | None = None) -> DataFrame:
    """One row ``source, target, degrees, hit_edges``; the search stops at the level reaching ``target``."""
    return separation_batch(edges, [(source, target)], max_depth, index)


def reach_within_hops(edges: DataFrame, sources: list[int], k: int = 10, index: EdgeIndex | None = None) -> DataFrame:
    """``source, reached, max_distance``: vertices within ``k`` hops of each source, itself included."""
    return _searched(edges, index, lambda used: breadth_first(used, sources, k),
                     lambda search: search.distances().groupBy("source").agg(
                         F.count(F.lit(1)).alias("reached"), F.max("distance").cast("int").alias("max_distance")))


def level_sizes(search: Search, edges: DataFrame) -> DataFrame:
    """``depth, frontier_size, edges_scanned`` of a single-source search."""
    dist = search.distances()
    return (dist.join(out_degrees(edges), dist["node_id"] == F.col("src"), "left")
            .groupBy(F.col("distance").alias("depth"))
            .agg(F.count(F.lit(1)).alias("frontier_size"),
                 F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("edges_scanned")))


def separation_report(edges: DataFrame, source: int = 5306, target: int = 14, max_depth: int = 10,
                      index: EdgeIndex | None = None) -> DataFrame:
    """``pos, line``: one progress line per level of the search for ``target``, then its outcome.

    The search stops at the level that reaches the target, like :func:`degrees_of_separation`.
    """
    wanted = _pair_table(edges.sparkSession, [(source, target)])

    def lines(search: Search) -> DataFrame:
        levels = level_sizes(search, edges).select(
            (F.col("depth") + 1).cast("int").alias("pos"),
            F.format_string("Level %d: %d characters reached, %d edges leave them",
                            "depth", "frontier_size", "edges_scanned").alias("line"))
        outcome = _hits(search, wanted, edges).select(
            F.lit(search.depth_count + 1).cast("int").alias("pos"),
            F.when(F.col("degrees").isNull(),
                   F.format_string("Character %d was not reached from %d within %d hops",
                                   "target", "source", F.lit(max_depth)))
            .otherwise(F.format_string("Character %d is %d steps away from %d; %d edges lead there",
                                       "target", "degrees", "source", "hit_edges"))
            .alias("line"))
        return levels.unionByName(outcome)

    return _searched(edges, index, lambda used: breadth_first(used, wanted, max_depth, wanted), lines)


def _followed_most(simple: DataFrame, sketches: DataFrame) -> DataFrame:
    """``dst, hub, sketch``: the vertices, numbered from 1, whose sketches would be sent along edges at the greatest cost."""
    cost = (simple.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).join(sketches, F.col("dst") == F.col("v"))
            .select("dst", (F.col("n") * F.length("sketch")).alias("cost")))
    ids = [r.dst for r in cost.orderBy(F.desc("cost"), "dst").limit(SHARED_SKETCHES).collect()]
    numbers = simple.sparkSession.createDataFrame([(v, i) for i, v in enumerate(ids, 1)], "dst long, hub int")
    return sketches.join(F.broadcast(numbers), F.col("v") == F.col("dst")).select("dst", "hub", "sketch")


def _one_hop_further(simple: DataFrame, sketches: DataFrame) -> DataFrame:
    """``v, sketch``: every vertex's sketch merged with those of its out-neighbours.

    Edges into the vertices that are followed most carry only a number to the vertex they leave, and every
    task has those vertices' sketches.
    """
    shared = sorted(_followed_most(simple, sketches).collect(), key=lambda r: r.hub)
    if not shared:
        return sketches
    numbers = F.broadcast(simple.sparkSession.createDataFrame([(r.dst, r.hub) for r in shared], "dst long, hub int"))
    no_hub, no_sketch = F.lit(None).cast("int").alias("hub"), F.lit(None).cast("binary").alias("sketch")
    followed = simple.join(numbers, "dst").select(F.col("src").alias("v"), no_sketch, "hub")
    others = (simple.join(numbers, "dst", "left_anti").join(sketches, F.col("dst") == F.col("v"))
              .select(F.col("src").alias("v"), "sketch", no_hub))
    near = (sketches.select("v", "sketch", no_hub).unionByName(followed).unionByName(others)
            .groupBy("v").agg(F.hll_union_agg("sketch").alias("sketch"), F.collect_list("hub").alias("hubs")))
    known = F.array(*[F.lit(bytes(r.sketch)) for r in shared])
    return near.select("v", F.aggregate("hubs", F.col("sketch"), lambda sketch, hub: F.hll_union(
        sketch, F.element_at(known, hub))).alias("sketch"))


def approx_reach(edges: DataFrame, nodes: DataFrame, k: int = 2, lg_config_k: int = 12) -> DataFrame:
    """``node_id, reach_estimate``: estimated vertices within ``k`` hops of each node in ``nodes``.

    Neighbourhood sketches (the approximate neighbourhood function): every vertex starts with a
    HyperLogLog sketch of itself and its out-neighbours; in each further round its sketch becomes the
    union of its own and those of its out-neighbours, so after round ``i`` it summarises every vertex
    within ``i`` hops. Sketch unions are partial aggregates, merged in each task before the shuffle; the
    sketches of the most followed vertices, which are the largest, are not shuffled at all. With
    ``lg_config_k = 12`` the relative standard error is about 1.6%; small sets are counted exactly.
    Repeated edges and self-loops do not change reach, so edges are deduplicated first.
    """
    simple = sinks.materialize(edges.select("src", "dst").distinct(), "simple_edges")
    vertices = simple.select(F.col("src").alias("v")).union(simple.select(F.col("dst").alias("v"))).union(
        nodes.select(F.col("node_id").alias("v"))).distinct()
    near = vertices.withColumn("within", F.col("v"))
    if k:  # the first round needs no sketches: its neighbours are the edges themselves
        near = near.unionByName(simple.select(F.col("src").alias("v"), F.col("dst").alias("within")))
    current = sinks.materialize(near.groupBy("v").agg(F.hll_sketch_agg("within", lg_config_k).alias("sketch")), "sketches")
    for further in range(1, k):
        current = _one_hop_further(simple, current)
        if further < k - 1:
            current = sinks.materialize(current, "sketches")
    wanted = nodes.select(F.col("node_id").alias("v")).distinct()
    return (current.join(wanted, "v", "left_semi")
            .select(F.col("v").alias("node_id"),
                    F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("reach_estimate")))
