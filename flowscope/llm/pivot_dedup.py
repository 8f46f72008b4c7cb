"""Near-duplicate embeddings through a pivot-permutation index.

Each vector is described by its nearest reference points, the pivots, in order. Inverted lists hold the vectors that
name a pivot, and the members of a list are grouped by the other pivots they name, so that only vectors which share
two pivots are candidates and have their cosine computed.

Embeddings often lean one way. Their mean is therefore taken away before pivots are chosen and compared. Pivots lie
apart, so that a tight group of vectors has few of them and its members share the same ones beyond it. Their number grows
with the table, which keeps candidates a shrinking share of all pairs. How many pivots describe a vector is measured: as few
as let sampled vectors share two with a neighbour at the least cosine that counts.

Equal vectors are joined into one before. Long lists are split by the second shared pivot, and what is still long
is searched in pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.groups import block_pairs, components, gathered_units, spanning_links, unit_tables
from flowscope.llm.vectors import comparable, matrix, sampled_vectors, unit_rows
from flowscope.session import scratch_path

PIVOTS = (512, 4096)
"""Fewest and most reference points. Between them there are four for each unit of the square root of the vectors."""
DEPTHS = (4, 6, 8, 12, 16, 24, 32)
"""How many pivots may describe a vector."""
FOUND = 0.995
"""Share of neighbours at the least cosine that must share two pivots."""
APART = 0.7
"""Pivots have a smaller cosine than this with each other."""
WHOLE = -1
"""The second pivot of a list that is not split."""


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the unit vectors in ``sample``, in order, without those close to one already taken."""
    taken = sample[:0]
    for start in range(0, len(sample), 256):
        block = sample[start : start + 256]
        block = block[(block @ taken.T).max(axis=1, initial=-1) < APART]
        near, chosen = block @ block.T >= APART, []
        for i in range(len(block)):
            if not near[i, chosen].any():
                chosen.append(i)
        taken = np.concatenate([taken, block[chosen]])
        if len(taken) >= count:
            break
    return taken[:count]


@dataclass
class PivotIndex:
    """Where vectors are seen from, the reference points around it, and how many describe a vector."""

    centre: np.ndarray
    pivots: np.ndarray
    depth: int

    def describe(self, rows: np.ndarray) -> np.ndarray:
        """The numbers of each unit vector's nearest pivots, nearest first."""
        near = (rows - self.centre) @ self.pivots.T
        top = np.argpartition(-near, self.depth - 1, axis=1)[:, : self.depth]
        return np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1)


def fitted_index(sample: np.ndarray, count: int, cosine: float) -> PivotIndex | None:
    """An index with up to ``count`` pivots that finds neighbours at ``cosine``; None if no depth finds enough.

    Neighbours are made from sampled vectors, moved by ``cosine`` along the difference of two others.
    """
    centre = sample.mean(axis=0)
    seen = sample - centre
    length = np.sqrt((seen * seen).sum(axis=1))
    pivots = spread_pivots(seen[length > 1e-9] / length[length > 1e-9, None], count)
    rows = sample[:2048]
    moved = np.roll(sample, 1, axis=0)[: len(rows)] - np.roll(sample, 2, axis=0)[: len(rows)]
    moved -= (moved * rows).sum(axis=1, keepdims=True) * rows
    size = np.sqrt((moved * moved).sum(axis=1))
    rows, moved = rows[size > 1e-9], moved[size > 1e-9] / size[size > 1e-9, None]
    if not len(rows):
        return None
    neighbours = cosine * rows + math.sqrt(max(0.0, 1 - cosine * cosine)) * moved
    for depth in DEPTHS:
        if depth > len(pivots) // 4:
            break
        index = PivotIndex(centre, pivots, depth)
        one, other = index.describe(rows), index.describe(neighbours)
        shared = sum((one == other[:, i : i + 1]).any(axis=1).astype(int) for i in range(depth))
        if (shared >= 2).mean() >= FOUND:
            return index
    return None


def sharing_groups(orders: np.ndarray, pivot: int) -> Iterator[np.ndarray]:
    """Rows that name the same pivot after ``pivot``, for each such pivot that two or more name."""
    row, place = np.nonzero(orders > pivot)
    named = orders[row, place]
    sort = np.argsort(named, kind="stable")
    starts = np.flatnonzero(np.diff(named[sort], prepend=-1))
    sizes = np.diff(starts, append=len(sort))
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
        yield row[sort[start : start + size]]


def share_earlier(left: np.ndarray, right: np.ndarray, pivot: int, second: int) -> np.ndarray:
    """Whether each pair of descriptions meets in an earlier list than that of ``pivot`` and ``second``."""
    limit = pivot if second == WHOLE else second
    early = [np.where((orders < limit) & (orders != pivot), orders, -1) for orders in (left, right)]
    both = np.intersect1d(*early)
    both = both[both >= 0]
    if not len(both):
        return np.zeros((len(left), len(right)), bool)
    one, other = ((orders[:, :, None] == both).any(axis=1).astype(np.float32) for orders in early)
    return one @ other.T > 0


def close_pairs(
    rows: np.ndarray, orders: np.ndarray, left: np.ndarray, right: np.ndarray, pivot: int, second: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a list, one from ``left`` and one from ``right``, that meet here first and reach ``cosine``."""
    same = right is left
    near = np.zeros((len(rows), len(rows)), bool)
    in_left = np.zeros(len(rows), bool)
    in_left[left] = True
    split = second == WHOLE and orders.shape[1] > 1
    for group in sharing_groups(orders, pivot) if split else [np.arange(len(rows))]:
        one, other = (group, group) if same else (group[in_left[group]], group[~in_left[group]])
        if len(one) and len(other):
            near[np.ix_(one, other)] = rows[one] @ rows[other].T >= cosine
    if same:
        near = np.triu(near, 1)
    one, other = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    if len(one) and orders.shape[1] > 1:
        near[np.ix_(one, other)] &= ~share_earlier(orders[one], orders[other], pivot, second)
    return np.nonzero(near)


def linked_vectors(vectors: DataFrame, cosine: float = 0.93, pivots: int | None = None, block_rows: int = 2048) -> DataFrame:
    """Near-duplicates among ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors link if their labels are equal and their cosine is at least ``cosine``. Rows whose id, label or vector is null,
    and vectors that are zero or hold null or non-finite components, link with nothing and stay. So do
    vectors of different lengths. Repeated rows count as links of each other. Other columns are ignored.

    ``pivots`` is their number, by default one that follows the table's size. Where pivots cannot tell neighbours
    from others, because there are few vectors or nearly all are close, every pair with the same label is compared.
    """
    spark = vectors.sparkSession
    usable = vectors.where(comparable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    path = scratch_path(spark, "distinct-vectors")
    grouped = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    grouped.withColumn("width", F.size("embedding")).write.parquet(path)
    distinct = spark.read.parquet(path)
    count = pivots or min(max(4 * math.isqrt(distinct.count()), PIVOTS[0]), PIVOTS[1])
    samples = sampled_vectors(distinct, "embedding", 4 * count)
    indexes = spark.sparkContext.broadcast({width: fitted_index(sample, count, cosine) for width, sample in samples.items()})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            orders: list = [None] * batch.num_rows
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                at = np.flatnonzero(widths == width)
                index = indexes.value.get(width)
                # Vectors without an index share one list. So do lengths so rare that the sample has none of them.
                rows = unit_rows(matrix(batch.column("embedding").take(pa.array(at)), width))
                found = np.zeros((len(at), 1), np.int64) if index is None else index.describe(rows)
                for i, order in zip(at.tolist(), found.tolist(), strict=True):
                    orders[i] = order
            column = pa.array(orders, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "nearest"])

    schema = distinct.withColumn("nearest", F.array(F.lit(0))).schema
    described = scratch_path(spark, "described-vectors")
    distinct.mapInArrow(describe, schema).write.parquet(described)
    lists = spark.read.parquet(described).withColumn("pivot", F.explode("nearest"))
    keys = ["label", "width", "pivot", "second"]
    # Written, so that Spark knows how few long lists there are and need not shuffle the vectors to find theirs.
    crowded = scratch_path(spark, "long-lists")
    lists.groupBy(*keys[:3]).agg((F.count("*") > block_rows).alias("long")).where("long").write.parquet(crowded)
    long = spark.read.parquet(crowded)
    later = F.filter("nearest", lambda other: other > F.col("pivot"))
    seconds = F.when(F.col("long") & (F.size("nearest") > 1), later).otherwise(F.array(F.lit(WHOLE)))
    lists = lists.join(long, keys[:3], "left").withColumn("second", F.explode(seconds)).drop("long")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in unit_tables(batches, [*keys, "low", "high"]):
            own, low = unit.column("own").to_numpy(), unit.column("low")[0].as_py()
            pivot, second = unit.column("pivot")[0].as_py(), unit.column("second")[0].as_py()
            rows = unit_rows(matrix(unit.column("embedding"), unit.column("width")[0].as_py()))
            orders = matrix(unit.column("nearest"), len(unit.column("nearest")[0])).astype(np.int64)
            first, copies = unit.column("first").to_numpy(), unit.column("copies").to_numpy()
            left = np.flatnonzero(own == low)
            right = left if unit.column("high")[0].as_py() == low else np.flatnonzero(own != low)
            a, b = close_pairs(rows, orders, left, right, pivot, second, cosine)
            if not len(a):
                continue
            counts = np.bincount(a, copies[b], len(first)) + np.bincount(b, copies[a], len(first))
            links = spanning_links(first[a], first[b])
            some = np.flatnonzero(counts)
            # Counts and links share a table: a row has either n or b.
            names = np.concatenate([first[some], [x for x, _ in links]]).astype(np.int64)
            found = pa.array([*counts[some].astype(int).tolist(), *[None] * len(links)], pa.int64())
            others = pa.array([*[None] * len(some), *[y for _, y in links]], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(names), others, found], ["a", "b", "n"])

    units = gathered_units(block_pairs(lists, keys, "first", block_rows), [*keys, "low", "high"])
    searched = scratch_path(spark, "vector-links")
    units.mapInArrow(search, "a long, b long, n long").write.parquet(searched)
    found = spark.read.parquet(searched)
    counts = found.where("n is not null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    joined = components(found.where("b is not null").select("a", "b")).withColumnRenamed("a", "first")
    classes = distinct.join(counts, "first", "left").join(joined, "first", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "first").alias("component")
    )
    rows = vectors.select("vec_id", "embedding", "label").join(classes, ["label", "embedding"], "left")
    alone = F.col("vec_id").isNull()
    return rows.select(
        "vec_id",
        F.when(alone, 0).otherwise(F.coalesce("n", F.lit(0))).cast("long").alias("n_links"),
        F.when(~alone, F.coalesce("component", "vec_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)))
