"""Work on groups of rows that share a key: hot groups in bounded blocks, and linked rows as components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.session import cut_lineage


def block_pairs(rows: DataFrame, keys: list[str], member: str, block_rows: int) -> DataFrame:
    """Rows of groups with two members or more, dealt out so that any two members of a group meet once.

    A group of up to ``block_rows`` rows is one block. A larger one is cut into blocks by the hash of
    ``member``, and each pair of blocks becomes a unit of its own: ``low`` and ``high`` name the
    pair and ``own`` the row's block. A task sees one unit at a time, whatever the group's size.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / block_rows).cast("int")
    own = rows.join(sizes, keys).withColumn("own", F.pmod(F.xxhash64(member), blocks).cast("int"))
    paired = own.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return paired.select(
        *rows.columns, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )


def gathered_units(units: DataFrame, keys: list[str]) -> DataFrame:
    """Bring the rows of each unit together, one after the other, in a partition."""
    return units.repartition(*keys).sortWithinPartitions(*keys)


def unit_tables(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of each unit in turn, from batches in which units follow one another."""
    waiting: list[pa.RecordBatch] = []
    last = None

    def joined() -> pa.RecordBatch:
        return waiting[0] if len(waiting) == 1 else pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]

    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for key in keys:
            coded = batch.column(key).dictionary_encode(null_encoding="encode").indices.to_numpy()
            changed[1:] |= coded[1:] != coded[:-1]
        starts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for start, stop in zip(starts, starts[1:], strict=False):
            value = [batch.column(key)[start].as_py() for key in keys]
            if waiting and value != last:
                yield joined()
                waiting = []
            waiting.append(batch.slice(start, stop - start))
            last = value
    if waiting:
        yield joined()


def spanning_links(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """As few of these links as connect what all of them connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (above := parent.setdefault(x, x)) != x:
            parent[x] = parent[above]
            x = above
        return x

    kept = []
    for a, b in zip(left.tolist(), right.tolist(), strict=True):
        x, y = root(a), root(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def components(links: DataFrame) -> DataFrame:
    """For each value in ``links`` (a, b: long), the smallest value it is connected to: columns a, component.

    Each round points every value at its smallest neighbour, follows these pointers to their ends, and
    contracts the links to them, which at least halves the values left. Rounds are checkpointed;
    nothing is collected.
    """
    rounds = []
    links = cut_lineage(links.where("a <> b").select("a", "b").distinct())
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = followed(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")))
        rounds.append(ends)
        first = links.join(ends, "a").select(F.col("component").alias("x"), F.col("b").alias("a"))
        second = first.join(ends, "a").select(F.col("x").alias("a"), F.col("component").alias("b"))
        links = cut_lineage(second.where("a <> b").distinct())
    if not rounds:
        return links.select("a", F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        above = found.select(F.col("a").alias("component"), F.col("component").alias("last"))
        found = rounds.pop().join(above, "component", "left").select("a", F.coalesce("last", "component").alias("component"))
    return found


def followed(pointers: DataFrame) -> DataFrame:
    """Follow ``component`` from value to value until each names the end of its chain."""
    pointers, moved = cut_lineage(pointers), True
    while moved:
        above = pointers.select(F.col("a").alias("component"), F.col("component").alias("next"))
        further = pointers.join(above, "component")
        further = cut_lineage(further.select("a", F.col("next").alias("component"), (F.col("next") != F.col("component")).alias("moved")))
        moved = not further.where("moved").isEmpty()
        pointers = further.select("a", "component")
    return pointers
