"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is the set of its runs of consecutive words. Documents with equal sets are one from the
start. The MinHash signatures of the rest are cut into bands, and documents that agree in a band
are candidates. Candidates are compared a batch of signature values at a time; a pair is dropped
once the posterior probability that its similarity reaches the threshold is below the miss
probability. Groups of surviving candidates are then compared exactly, on their full sets.

No step lists all pairs of a group: within a task pairs are compared in memory, and only enough
links to hold its connected documents together leave it. Groups beyond ``BLOCK_ROWS`` documents
are cut into blocks, and each pair of blocks is one piece of work.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm import bloom
from starling.llm.components import connected_components
from starling.llm.tables import annotate, map_groups, stored
from starling.llm.words import mix, shingle_sets

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MISS_PROBABILITY = 1e-5
BAND_ROWS = 5
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 20
_BATCH = 20


def bands(threshold: float, miss: float = MISS_PROBABILITY) -> int:
    """How many bands leave a pair at the threshold without a shared one with at most ``miss`` probability."""
    return math.ceil(math.log(miss) / math.log1p(-threshold ** BAND_ROWS))


@lru_cache(maxsize=4)
def _hash_functions(size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    return (rng.integers(1, 2**32, (size, 1), dtype=np.uint32) | np.uint32(1),
            rng.integers(0, 2**32, (size, 1), dtype=np.uint32))


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """The least value of each of ``size`` hash functions over a set."""
    factors, masks = _hash_functions(size)
    least = np.full(size, 2**32 - 1, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 4096):
        np.minimum(least, ((values[at:at + 4096] ^ masks) * factors).min(axis=1), out=least)
    return least


def least_matches(size: int, threshold: float, miss: float = MISS_PROBABILITY) -> np.ndarray:
    """For each number of compared values, up to ``size``, the fewest matches that keep a pair.

    With a uniform prior the similarity of a pair with ``m`` matches among ``n`` values has the
    density s^m (1-s)^(n-m), up to a factor.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    least = np.zeros(size + 1, dtype=np.int64)
    for n in range(1, size + 1):
        m = np.arange(n + 1)[:, None]
        log_density = m * np.log(grid) + (n - m) * np.log1p(-grid)
        density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        above = density[:, grid >= threshold].sum(axis=1) / density.sum(axis=1)
        least[n] = np.argmax(above >= miss)
    return least


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that the links ``a``-``b`` connect it to."""
    labels = np.arange(size)
    while True:
        low = np.minimum(labels[a], labels[b])
        after = labels.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if np.array_equal(after, labels):
            return labels
        labels = after


def similar_signatures(signatures: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows that stay plausible through every batch of signature values."""
    a, b = np.triu_indices(len(signatures), 1)
    matches = np.zeros(len(a), dtype=np.int64)
    by_function = np.ascontiguousarray(signatures.T)
    for at in range(0, len(by_function), _BATCH):
        for values in by_function[at:at + _BATCH]:
            matches += values[a] == values[b]
        plausible = matches >= least[min(at + _BATCH, signatures.shape[1])]
        a, b, matches = a[plausible], b[plausible], matches[plausible]
    return a, b


def similar_sets(sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of sets whose Jaccard similarity reaches the threshold, by exact counts."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    element, owner = element[(shared := times[element] > 1)], owner[shared]
    order = np.argsort(element, kind="stable")
    element, owner = np.unique(element[order], return_inverse=True)[1], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for first in range(0, int(element[-1]) + 1 if len(element) else 0, 4096):  # columns of the membership matrix
        begin, end = np.searchsorted(element, [first, first + 4096])
        member = np.zeros((len(sets), 4096), dtype=np.float32)
        member[owner[begin:end], element[begin:end] - first] = 1
        common += member @ member.T
    sizes = np.array([len(s) for s in sets])
    a, b = np.triu_indices(len(sets), 1)
    similar = common[a, b] >= threshold * (sizes[a] + sizes[b] - common[a, b]) - 1e-6
    return a[similar], b[similar]


def _star(ids: pa.Array, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links that hold together what the pairs ``a``-``b`` connect: one for each further row."""
    labels = local_components(len(ids), a, b)
    linked = np.flatnonzero(labels != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([ids.take(linked), ids.take(labels[linked])], ["a", "b"])


def _dealt(rows: DataFrame, group: str) -> DataFrame:
    """Rows with ``work``: the group, or for a group of several ``blocks`` each pair of them.

    A row of such a group goes to every pair that its own block belongs to.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.when(F.col("blocks") < 2, F.array(own)).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != F.col("own")))
    return (rows.withColumn("own", own).withColumn("other", F.explode(others))
            .withColumn("work", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
            .drop("own", "other", "blocks", group))


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when the Jaccard similarity of their sets of ``shingle_words``
    consecutive space-separated words (A-Z lower-cased) is at least ``threshold``. ``component_id``
    is the smallest id that links lead to; that document is ``kept``. A text of fewer words is one
    run. Texts without words, null ones included, and rows without an id are linked with nothing.
    Rows that repeat an id count as one document.
    """
    n_bands = bands(threshold)
    size = n_bands * BAND_ROWS

    def fingerprint(texts: pa.Array) -> list[pa.Array]:
        counts, hashes, signatures, keys = [], [], [], []
        for shingles in shingle_sets(texts, shingle_words):
            counts.append(len(shingles))
            least = signature(shingles, size) if len(shingles) else np.zeros(0, dtype=np.uint32)
            hashes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            signatures.append(least.tobytes())
            if len(least):
                banded = least.reshape(n_bands, BAND_ROWS).astype(np.uint64)
                key = np.arange(n_bands, dtype=np.uint64)
                for column in banded.T:
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
                keys.append(key.view(np.int64))
            else:
                keys.append(np.zeros(0, dtype=np.int64))
        return [pa.array(counts, pa.int64()), pa.array(hashes, pa.binary()), pa.array(signatures, pa.binary()),
                pa.array(keys, pa.list_(pa.int64()))]

    prints = stored(annotate(docs, text_col, [id_col], "n_shingles long, set_hash binary, signature binary, "
                             "bands array<long>", fingerprint)
                    .withColumn("doc_id", F.col(f"row.`{id_col}`")).drop("row"), "fingerprints")
    usable = prints.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    copies = stored(usable.groupBy("set_hash").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .filter("n > 1").drop("n"), "equal-sets")
    distinct = (usable.join(copies, "set_hash", "left").filter("first IS NULL OR first = doc_id")
                .select("doc_id", "n_shingles", "signature", "bands"))
    candidates = connected_components(_plausible_links(distinct, size, threshold))
    linked = connected_components(_exact_links(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                                               distinct, candidates, shingle_words, threshold))
    linked = stored(linked, "near-copies")
    classes = stored(copies.join(linked, F.col("first") == F.col("node"), "left")
                     .select("set_hash", F.coalesce("component", "first").alias("class_id")), "equal-set-classes")
    component = F.coalesce("class_id", "component", "doc_id")
    return (prints.select("doc_id", "n_shingles", "set_hash").join(classes, "set_hash", "left")
            .join(linked, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def _among(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``doc_id`` is not in ``members``, so that a join of the
    two does not shuffle what it would drop."""
    return rows.filter(bloom.may_hold(members.select(F.xxhash64("doc_id")), F.xxhash64("doc_id")))


def _plausible_links(distinct: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links between documents that share a band and stay plausible when signatures are compared."""
    members = distinct.select("doc_id", F.explode("bands").alias("band"))
    # Bands that hold the same documents, as those of near-equal texts do, are compared once.
    buckets = (members.groupBy("band").agg(F.count(F.lit(1)).alias("n"),
                                           F.bit_xor(F.xxhash64("doc_id")).alias("members"))
               .filter("n > 1").groupBy("members", "n").agg(F.min("band").alias("band")))
    blocks = F.when(F.col("n") <= BLOCK_ROWS, 1).otherwise(F.ceil(F.col("n") * 2 / BLOCK_ROWS)).cast("long")
    compared = stored(members.join(buckets, "band").select("band", "doc_id", blocks.alias("blocks")), "candidates")
    least = least_matches(size, threshold)

    def compare(group: pa.RecordBatch) -> pa.RecordBatch:
        signatures = np.frombuffer(b"".join(group.column("signature").to_pylist()), dtype=np.uint32)
        return _star(group.column("doc_id"), *similar_signatures(signatures.reshape(group.num_rows, size), least))

    rows = compared.join(_among(distinct.select("doc_id", "signature"), compared), "doc_id")
    return stored(map_groups(_dealt(rows, "band"), "a long, b long", compare), "plausible-links")


def _exact_links(docs: DataFrame, distinct: DataFrame, candidates: DataFrame, shingle_words: int,
                 threshold: float) -> DataFrame:
    """Links between documents of one candidate group whose full sets are similar enough."""
    members = stored(candidates.join(distinct.select("doc_id", "n_shingles"), F.col("node") == F.col("doc_id"))
                     .select("doc_id", "component", "n_shingles"), "candidate-groups")
    load = F.greatest(F.col("rows") / BLOCK_ROWS, F.col("shingles") / BLOCK_SHINGLES)
    groups = stored(members.groupBy("component").agg(F.count(F.lit(1)).alias("rows"), F.sum("n_shingles").alias("shingles"))
                    .select("component", F.when(load <= 1, 1).otherwise(F.ceil(load * 2)).cast("long").alias("blocks")),
                    "candidate-group-sizes")
    texts = _among(docs, members).join(members.join(groups, "component").select("doc_id", "component", "blocks"), "doc_id")

    def sets(column: pa.Array) -> list[pa.Array]:
        return [pa.array([s.tobytes() for s in shingle_sets(column, shingle_words)], pa.binary())]

    def compare(group: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.frombuffer(s, dtype=np.uint64) for s in group.column("shingles").to_pylist()]
        return _star(group.column("doc_id"), *similar_sets(found, threshold))

    rows = annotate(texts, "text", ["doc_id", "component", "blocks"], "shingles binary", sets).select("row.*", "shingles")
    return stored(map_groups(_dealt(rows, "component"), "a long, b long", compare), "exact-links")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document left of each group of near copies: the one with the smallest id."""
    grouped = group_near_copies(docs, id_col, text_col, shingle_words, threshold)
    dropped = stored(grouped.filter(~F.col("kept")).select("doc_id").distinct(), "dropped-ids")
    return docs.join(dropped, docs[id_col] == dropped["doc_id"], "left_anti")
