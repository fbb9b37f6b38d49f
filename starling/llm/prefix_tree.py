"""The tree of shared conversation openings, for reusing what was computed for a common prefix.

Every distinct sequence of opening turns is a node; conversations that begin with it are its
members. Equal conversations are merged first. The distinct ones are dealt into shards by ranges of
their turn sequence, so each shard holds neighbouring branches. A shard packs them into a
double-array trie (BASE and CHECK over dense turn numbers) and walks it for the nodes. Only nodes on
the paths at a shard's two edges can lie in other shards too: these upper nodes' sums are merged
globally, whatever number of conversations share them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.tables import stored

#: Turns of distinct conversations that one shard holds, about 40 bytes each.
SHARD_TURNS = 500_000
#: Ids written into one piece of text on the way to a digest.
IDS_AT_ONCE = 100_000
FREE = -1
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_chars long, ends_sha256 string")
PART = NODE + ", chars long, key string, parent_key string"


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` (an array of ``said``, a digest of role and text, and ``chars``) from rows of
    ``conv_id, turn, role, text``, in order of ``turn``, null first.

    Null roles and texts count as empty. Rows that share a turn number are ordered by their digest.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    ordered = F.sort_array(F.collect_list(F.struct("turn", said.alias("said"), F.length(text).alias("chars"))))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["said"].alias("said"), t["chars"].alias("chars"))).alias("turns"))


class DoubleArrayTrie:
    """A trie packed into two arrays: turn ``t`` leads from cell ``c`` to ``base[c] + t``, if
    ``check`` of that cell is ``c``. Cell 0 is the root."""

    def __init__(self, turns: np.ndarray, offsets: np.ndarray):
        self.turns, self.offsets = turns, offsets
        self.base = np.zeros(64, dtype=np.int64)
        self.check = np.full(64, FREE, dtype=np.int64)
        self.check[0] = 0
        self._full = 1  # no cell before this one is free
        at = np.zeros(len(offsets) - 1, dtype=np.int64)
        for depth in range(int(np.diff(offsets).max(initial=0))):
            alive = np.flatnonzero(np.diff(offsets) > depth)
            turn = turns[offsets[alive] + depth]
            order = np.lexsort((turn, at[alive]))
            parents, children = at[alive][order], turn[order]
            fresh = np.ones(len(order), dtype=bool)
            fresh[1:] = (parents[1:] != parents[:-1]) | (children[1:] != children[:-1])
            self._place(parents[fresh], children[fresh])
            at[alive] = self.base[at[alive]] + turn

    def _free(self, begin: int, wanted: int) -> np.ndarray:
        """The next free cells from ``begin`` on, growing the arrays where there are too few."""
        while True:
            found = np.flatnonzero(self.check[begin:begin + 4 * wanted + 256] == FREE) + begin
            if len(found) >= wanted or begin + 4 * wanted + 256 < len(self.check):
                return found[:wanted] if len(found) >= wanted else self._more(found, begin + 4 * wanted + 256, wanted)
            self._grow(len(self.check) + wanted)

    def _more(self, found: np.ndarray, begin: int, wanted: int) -> np.ndarray:
        return np.concatenate((found, self._free(begin, wanted - len(found))))

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, dtype=np.int64)))
            self.check = np.concatenate((self.check, np.full(more, FREE, dtype=np.int64)))

    def _place(self, parents: np.ndarray, children: np.ndarray) -> None:
        """Find room for the children of every cell of a level; both arrays are sorted by parent."""
        cuts = np.flatnonzero(np.concatenate(([True], parents[1:] != parents[:-1], [True])))
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if end - begin > 1:
                self._fit(parents[begin], children[begin:end])
        alone = cuts[:-1][np.diff(cuts) == 1]
        if len(alone):
            cells = self._free(self._full, len(alone))
            self.base[parents[alone]] = cells - children[alone]
            self.check[cells] = parents[alone]
            self._full = int(cells[-1]) + 1

    def _fit(self, parent: int, children: np.ndarray) -> None:
        apart, begin = children - children[0], self._full
        while True:
            starts = self._free(begin, 64)
            self._grow(int(starts[-1] + apart[-1]) + 1)
            fits = (self.check[starts[:, None] + apart] == FREE).all(axis=1)
            if fits.any():
                cells = starts[np.argmax(fits)] + apart
                self.base[parent] = cells[0] - children[0]
                self.check[cells] = parent
                return
            begin = int(starts[-1]) + 1

    def walk(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each depth the sequences that reach it and the cells where they are then."""
        at = np.zeros(len(self.offsets) - 1, dtype=np.int64)
        yield 0, np.arange(len(at)), at
        for depth in range(int(np.diff(self.offsets).max(initial=0))):
            alive = np.flatnonzero(np.diff(self.offsets) > depth)
            cells = self.base[at[alive]] + self.turns[self.offsets[alive] + depth]
            if (self.check[cells] != at[alive]).any():
                raise AssertionError("a packed sequence is missing from the trie")
            at[alive] = cells
            yield depth + 1, alive, cells


def _dense(said: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Turn numbers from 0 without gaps, in order of first depth and sequence, so that the turns that
    follow one prefix have close numbers and pack tightly."""
    depth = np.arange(len(said)) - np.repeat(offsets[:-1], np.diff(offsets))
    order = np.argsort(depth, kind="stable")
    _, first, number = np.unique(said[order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), dtype=np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    out = np.empty(len(said), dtype=np.int64)
    out[order] = rank[number]
    return out


def _path_keys(said: np.ndarray) -> list[str]:
    """A digest of every beginning of a turn sequence, the empty one included."""
    digest = hashlib.md5()
    keys = [digest.hexdigest()]
    for turn in said.tolist():
        digest.update(turn)
        keys.append(digest.hexdigest())
    return keys


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard (sorted distinct sequences): whole ones, and parts of upper ones, which have a ``key``."""
    said = shard.column("said").combine_chunks()
    offsets = said.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    said = np.array(said.flatten().to_pylist(), dtype="S32")
    chars = shard.column("chars").combine_chunks().flatten().to_numpy()
    conv, weight = shard.column("conv_id").to_numpy(), shard.column("n").to_numpy()
    trie = DoubleArrayTrie(_dense(said, offsets), offsets)
    size = len(trie.check)
    n, leaves, saved, children, length = (np.zeros(size, dtype=np.int64) for _ in range(5))
    least = np.full(size, np.iinfo(np.int64).max)
    ends, levels, keys = np.full(size, -1), [], {}
    for depth, alive, cells in trie.walk():
        np.add.at(n, cells, weight[alive])
        np.minimum.at(least, cells, conv[alive])
        stop = np.diff(offsets)[alive] == depth
        ends[cells[stop]] = alive[stop]
        if depth:
            length[cells] = chars[offsets[alive] + depth - 1]
        levels.append(np.unique(cells))
        for edge in (0, len(conv) - 1):
            if alive[0 if not edge else -1] == edge:
                keys[int(cells[0 if not edge else -1])] = (edge, depth)
    paths = {edge: _path_keys(said[offsets[edge]:offsets[edge + 1]]) for edge in {0, len(conv) - 1}}
    upper = np.zeros(size, dtype=bool)
    upper[list(keys)] = True
    for cells in reversed(levels):
        whole = cells[~upper[cells]]
        leaves[whole] += children[whole] == 0
        saved[whole] += (n[whole] - 1) * length[whole]
        if whole.size:
            above = trie.check[whole]
            np.add.at(children, above, 1)
            np.add.at(leaves, above, leaves[whole])
            np.add.at(saved, above, saved[whole])
    cells = np.concatenate(levels)
    depths = np.repeat(np.arange(len(levels)), [len(x) for x in levels])
    above = trie.check[cells]
    key = [paths[keys[c][0]][keys[c][1]] if c in keys else None for c in cells.tolist()]
    parent_key = [paths[keys[p][0]][keys[p][1]] if d and p in keys else None
                  for p, d in zip(above.tolist(), depths.tolist())]
    ended = shard.column("ends").take(pa.array(ends[cells], mask=ends[cells] < 0))
    return pa.table([
        pa.array(least[cells]), pa.array(depths), pa.array(least[above], mask=upper[above]), pa.array(n[cells]),
        pa.array(children[cells]), pa.array(leaves[cells]), pa.array(saved[cells]), ended, pa.array(length[cells]),
        pa.array(key, pa.string()), pa.array(parent_key, pa.string())], [f.split()[0] for f in PART.split(", ")])


def _merged_upper(parts: DataFrame) -> DataFrame:
    """The upper nodes with the sums of all shards: at most two paths for each shard, in one task."""
    sums = parts.groupBy("key", "parent_key", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")])
    schema = pa.schema([(f.name, pa.string() if f.dataType == T.StringType() else pa.int64()) for f in parts.schema])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = {row["key"]: row for batch in batches for row in batch.to_pylist()}
        for row in sorted(nodes.values(), key=lambda r: -r["depth"]):
            row["n_leaves"] += not row["n_children"]
            row["saved_chars"] += (row["n_convs"] - 1) * row["chars"]
            above = nodes.get(row["parent_key"])
            row["parent_conv_id"] = above and above["conv_id"]
            if above:
                above["n_children"] += 1
                above["n_leaves"] += row["n_leaves"]
                above["saved_chars"] += row["saved_chars"]
        if nodes:
            yield from pa.Table.from_pylist(list(nodes.values()), schema=schema).to_batches()

    return sums.repartition(1).mapInArrow(fold, PART)


def id_digests(members: DataFrame) -> DataFrame:
    """``same, ends``: for each value of ``same`` the SHA-256 of its ``conv_id``s, ascending, joined by commas.

    A digest takes its input in order, so the ids are sorted over all tasks, written into pieces of
    text where they are, and only the pieces of one value follow each other through one task.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            begin, out = 0, []
            for end in range(1, len(ids) + 1):
                if end == len(ids) or same[end] != same[begin] or end - begin == IDS_AT_ONCE:
                    out.append((same[begin], ids[begin], ",".join(map(str, ids[begin:end]))))
                    begin = end
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["same", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, digest = None, None
        for batch in batches:
            done = []
            for same, ids in zip(batch.column("same").to_pylist(), batch.column("ids").to_pylist()):
                if same == present:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((present, digest.hexdigest()))
                present, digest = same, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["same", "ends"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([present]), pa.array([digest.hexdigest()])], ["same", "ends"])

    ordered = members.select("same", "conv_id").repartitionByRange("same", "conv_id").sortWithinPartitions("same", "conv_id")
    return (ordered.mapInArrow(pieces, "same string, first long, ids string")
            .repartition("same").sortWithinPartitions("same", "first").select("same", "ids")
            .mapInArrow(digests, "same string, ends string"))


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations in ``sequences`` (as :func:`turn_sequences`
    gives them, one row per conversation), the empty opening included.

    ``conv_id``: the smallest member, which with ``depth`` (its turns) names the node; ``parent_conv_id``
    (null for the root); ``n_convs``: members; ``n_children``; ``n_leaves``: nodes without children in its
    subtree, itself included; ``saved_chars``: summed over the subtree, the characters of a node's last
    text for each member but one; ``ends_sha256``: digest of the ids of the conversations that end there,
    ascending, joined by commas. Conversations without turns are members of the root. Without
    conversations there are no nodes. One conversation's digests, never its texts, lie in one task.
    """
    said = F.col("turns.said")
    keyed = stored(sequences.select("conv_id", said.alias("said"), F.col("turns.chars").alias("chars"),
                                    F.md5(F.array_join(said, "")).alias("same")), "conversation-turns")
    distinct = keyed.groupBy("same").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"),
                                         F.any_value("said").alias("said"), F.any_value("chars").alias("chars"))
    distinct = stored(distinct.join(id_digests(keyed), "same").drop("same"), "distinct-conversations")
    shards = max(1, math.ceil((distinct.agg(F.sum(F.size("said"))).first()[0] or 0) / SHARD_TURNS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield from _shard_nodes(pa.Table.from_batches(held)).to_batches()

    parts = stored(distinct.repartitionByRange(shards, "said").sortWithinPartitions("said").mapInArrow(run, PART),
                   "conversation-nodes")
    upper = stored(_merged_upper(parts.filter("key IS NOT NULL")), "conversation-upper-nodes")
    whole = parts.filter("key IS NULL")
    below = (whole.filter("parent_key IS NOT NULL").drop("parent_conv_id")
             .join(upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key"))
    nodes = upper.unionByName(whole.filter("parent_key IS NULL")).unionByName(below)
    return nodes.select(*[f.split()[0] for f in NODE.split(", ")[:-1]],
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
