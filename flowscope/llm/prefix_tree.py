"""The prefix tree of conversations: which openings conversations share, and what sharing them saves.

Each turn becomes a digest, and each conversation a sequence of digests. Equal conversations are counted
once. In sorted order, the length of the opening that two neighbours share is an edge between them.
Taking the edges from the deepest up, a union-find structure merges runs of neighbours; each merge
makes, or widens, the branching node where the two runs part. Single-child nodes between two
branching nodes follow from these runs.

Sorted conversations are cut into stretches, one forest each. What lies wholly inside a stretch is
final there. A node on the opening that a stretch shares with its neighbours is contracted to sums, which are added up
over all stretches: each node of the tree is counted by the first stretch that it appears in.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.groups import unit_tables
from flowscope.session import scratch_path

STRETCH_TURNS = 1_000_000
"""Turns of different conversations that one forest covers, about 20 MB; a longer conversation makes its own."""

NO_IDS = sha256(b"").hexdigest()
PARTS_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, node_key binary, parent_key binary"
)


def conversation_sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: digests and sizes (characters) of its turns in order, and a digest of them all."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("size"))
    found = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    named = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
    both = named.join(found, "conv_id", "full").withColumn("digests", F.coalesce("turns.digest", F.array().cast("array<binary>")))
    sizes = F.coalesce("turns.size", F.array().cast("array<int>"))
    sequence = F.unhex(F.sha2(F.array_join(F.transform("digests", F.hex), "").cast("binary"), 256))
    return both.select("conv_id", "digests", sizes.alias("sizes"), sequence.alias("sequence"))


def counted_sequences(sequences: DataFrame) -> DataFrame:
    """Different sequences with their number of conversations, and the smallest id and the digest of the ids of these.

    A group of equal conversations streams through one task in the order of its ids; it's never held there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, size, ids = None, None, 0, None
        for batch in batches:
            done = []
            for sequence, conv_id in zip(batch.column("sequence").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if sequence != key:
                    if size:
                        done.append((first, size, ids.hexdigest()))
                    key, first, size, ids = sequence, conv_id, 1, sha256(str(conv_id).encode())
                else:
                    size += 1
                    ids.update(f",{conv_id}".encode())
            yield from made(done)
        if size:
            yield from made([(first, size, ids.hexdigest())])

    def made(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "n_convs", "ends_sha256"])

    grouped = sequences.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
    counted = grouped.mapInArrow(count, "conv_id long, n_convs long, ends_sha256 string")
    return sequences.drop("sequence").join(counted, "conv_id")


def shared_turns(own: str, other: str) -> Column:
    """How many turns two different sequences have in common at their start; -1 without a second one."""
    same = F.zip_with(own, other, lambda a, b: a.eqNullSafe(b))
    return F.when(F.col(other).isNull(), -1).otherwise(F.array_position(same, False) - 1).cast("long")


def sorted_stretches(counted: DataFrame, stretch_turns: int) -> DataFrame:
    """Sequences in order, cut into stretches that know how much they share with their neighbours."""
    spark = counted.sparkSession
    path = scratch_path(spark, "sequences")
    counted.write.parquet(f"{path}/all")
    counted = spark.read.parquet(f"{path}/all")
    turns = counted.agg(F.sum(F.size("digests") + 1)).first()[0] or 0
    ordered = counted.repartitionByRange(turns // stretch_turns + 1, "digests").sortWithinPartitions("digests")
    ordered.withColumn("serial", F.monotonically_increasing_id()).write.parquet(f"{path}/sorted")
    ordered = spark.read.parquet(f"{path}/sorted").withColumn("stretch", F.shiftright("serial", 33))
    ends = ordered.groupBy("stretch").agg(F.min_by("digests", "serial").alias("first"), F.max_by("digests", "serial").alias("last"))
    # One row per stretch.
    along = Window.orderBy("stretch")
    ends = ends.select("stretch", "first", "last", F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("after"))
    return ordered.join(
        ends.select("stretch", shared_turns("first", "before").alias("shared_before"), shared_turns("last", "after").alias("shared_after")),
        "stretch",
    )


def merged_runs(lengths: list[int], shared: np.ndarray, ids: list[int]) -> dict[str, np.ndarray]:
    """The nodes at which sequences end or part, from the turns that sorted neighbours share.

    For each node: its run of sequences (``low`` to ``high``), its depth, the depth of its topmost single-child
    ancestor or itself (``top``), the smallest id of its run, how often further runs joined it, and its parent node, -1 for the last.
    """
    count = len(lengths)
    low, high, depth, first = list(range(count)), list(range(count)), list(lengths), list(ids)
    joins, top, parent = [0] * count, [0] * count, [-1] * count
    root, node = list(range(count)), list(range(count))
    for left in np.argsort(-shared, kind="stable").tolist():
        level, run = int(shared[left]), left
        while root[run] != run:
            root[run] = root[root[run]]
            run = root[run]
        a, b = node[run], node[left + 1]
        if depth[a] > level:
            top[a], parent[a] = level + 1, len(depth)
            for column, value in ((low, low[a]), (high, 0), (depth, level), (first, first[a]), (joins, 0), (top, 0), (parent, -1)):
                column.append(value)
            a = node[run] = len(depth) - 1
        top[b], parent[b] = level + 1, a
        high[a], first[a] = high[b], min(first[a], first[b])
        joins[a] += 1
        root[left + 1] = run
    named = {"low": low, "high": high, "depth": depth, "first": first, "joins": joins, "top": top, "parent": parent}
    return {name: np.array(column, np.int64) for name, column in named.items()}


def opening_keys(digests: list[bytes], depth: int) -> list[bytes]:
    """A key for each opening of up to ``depth`` turns, none included."""
    state = blake2b(digest_size=16)
    keys = [state.digest()]
    for digest in digests[:depth]:
        state.update(digest)
        keys.append(state.digest())
    return keys


def forest_nodes(stretch: pa.RecordBatch) -> pa.RecordBatch:
    """All nodes of a stretch's forest, with sums over the part of the tree that the stretch counts."""
    stretch = stretch.take(pc.sort_indices(stretch.column("serial")))
    before, after = stretch.column("shared_before")[0].as_py(), stretch.column("shared_after")[0].as_py()
    counts = stretch.column("n_convs").to_numpy()
    digests = stretch.column("digests")
    lengths = digests.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    codes = digests.flatten().dictionary_encode().indices.to_numpy()
    size_sums = np.concatenate([[0], np.cumsum(stretch.column("sizes").flatten().to_numpy(), dtype=np.int64)])

    def opening(sequences: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Characters in the first ``turns`` turns."""
        return size_sums[starts[sequences] + turns] - size_sums[starts[sequences]]

    last = len(lengths) - 1
    shared, alive, at = np.zeros(last, np.int64), np.arange(last), 0
    while len(alive := alive[(lengths[alive] > at) & (lengths[alive + 1] > at)]):
        alive = alive[codes[starts[alive] + at] == codes[starts[alive + 1] + at]]
        at += 1
        shared[alive] = at
    runs = merged_runs(lengths.tolist(), shared, stretch.column("conv_id").to_pylist())

    # One row for each depth from the top to the depth of each run.
    heights = runs["depth"] - runs["top"] + 1
    run = np.repeat(np.arange(len(heights)), heights)
    depth = np.arange(len(run)) - np.repeat(np.cumsum(heights) - heights, heights) + runs["top"][run]
    low, high = runs["low"][run], runs["high"][run]
    counted_before = (low == 0) & (depth <= before)
    is_open = counted_before | ((high == last) & (depth <= after))

    everyone = np.arange(last + 1)
    totals = opening(everyone, lengths)
    new = totals - opening(everyone, np.maximum(np.concatenate([[before], shared]), 0))
    childless = lengths > np.append(shared, after)
    conv_sums, all_sums, new_sums, leaf_sums = (
        np.concatenate([[0], np.cumsum(c, dtype=np.int64)]) for c in (counts, counts * totals, new, childless)
    )
    above = opening(low, np.maximum(depth - 1, 0))
    n_convs = conv_sums[high + 1] - conv_sums[low]
    own_nodes = np.where(counted_before, new[0], totals[low] - above) + new_sums[high + 1] - new_sums[low + 1]
    continues = (lengths[low] > depth) & (~counted_before | (depth == before))
    joins = np.where(depth == runs["depth"][run], runs["joins"][run], 0)
    ends = stretch.column("ends_sha256").take(pa.array(low))
    ends_here = pa.array((lengths[low] == depth) & ~counted_before)

    # Openings that are shared with a neighbour are those of the first and the last sequence.
    keys_first, keys_last = (opening_keys(digests[i].as_py(), depth) for i, depth in ((0, before), (last, after)))

    def keys(rows: np.ndarray, depths: np.ndarray) -> pa.Array:
        found = np.full(len(run), None, object)
        for row in np.flatnonzero(rows).tolist():
            at = depths[row]
            found[row] = keys_first[at] if low[row] == 0 and at <= before else keys_last[at]
        return pa.array(found, pa.binary())

    parent = runs["parent"][run]
    at_top = depth == runs["top"][run]
    # Positions of the parents' rows: the row above, or the deepest row of the parent run.
    deepest = np.cumsum(heights) - 1
    above_row = np.where(at_top, deepest[parent], np.arange(len(run)) - 1)
    has_parent = depth > 0
    under_open = has_parent & is_open[np.maximum(above_row, 0)]
    parent_first = runs["first"][np.where(at_top, parent, run)]
    parent_keys = np.full(len(run), None, object)
    open_keys = keys(is_open, depth)
    if under_open.any():
        picked = open_keys.take(pa.array(above_row[under_open])).to_pylist()
        for row, key in zip(np.flatnonzero(under_open).tolist(), picked, strict=True):
            parent_keys[row] = key
    columns = {
        "conv_id": pa.array(runs["first"][run]),
        "depth": pa.array(depth),
        "parent_conv_id": pa.array(parent_first, mask=~has_parent),
        "n_convs": pa.array(n_convs),
        "n_children": pa.array(joins + continues),
        "n_leaves": pa.array(leaf_sums[high + 1] - leaf_sums[low]),
        "saved_tokens": pa.array(all_sums[high + 1] - all_sums[low] - n_convs * above - own_nodes),
        "ends_sha256": pc.if_else(ends_here, ends, pa.scalar(None, pa.string())),
        "node_key": open_keys,
        "parent_key": pa.array(parent_keys, pa.binary()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, stretch_turns: int = STRETCH_TURNS) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (conv_id, turn, role, text).

    A node at depth d stands for one opening of d turns, equal in roles and texts, and its members are the conversations
    that start with it; the root, at depth 0, holds them all. ``conversations`` (conv_id) may name more that have no turn.
    Columns: conv_id (smallest member), depth, parent_conv_id (that of the parent), n_convs (members), n_children,
    n_leaves (childless nodes at or below it), saved_tokens (characters saved at or below it by storing each
    node's last text once), ends_sha256 (digest of the ids of members with no further turn, ascending, with commas).

    Turns are ordered by ``turn``, null first, and by the digest of role and text where it repeats. A repeated row is a
    further turn. A null role or text counts as empty. Rows without a conv_id belong to no conversation. No
    conversations give no rows. Other columns are ignored. A task holds the digests of a conversation's turns, not their texts.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "prefix-tree")
    named = turns if conversations is None else conversations
    conversation_sequences(turns, named).write.parquet(f"{path}/sequences")
    counted = counted_sequences(spark.read.parquet(f"{path}/sequences"))
    stretches = sorted_stretches(counted, stretch_turns)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in unit_tables(batches, ["stretch"]):
            yield forest_nodes(stretch)

    gathered = stretches.repartition("stretch").sortWithinPartitions("stretch")
    gathered.mapInArrow(grow, PARTS_SCHEMA).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("node_key IS NOT NULL").groupBy("node_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("parent_key").alias("parent_key")
    )
    closed = nodes.where("node_key IS NULL").drop("node_key")
    parents = merged.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    every = closed.unionByName(merged.drop("node_key"), allowMissingColumns=True).join(parents, "parent_key", "left")
    return every.select(
        "conv_id",
        "depth",
        F.coalesce("_parent", "parent_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )
