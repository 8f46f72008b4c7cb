"""Merkle manifest of a dataset: one root over all records, and for each record a witness that proves it.

Records of a group are leaves in a given order; every two neighbours become the hash of both, level by
level, and a node without a neighbour is hashed alone. The groups' own roots are then the leaves of one
more tree.

Leaves are appended one after the other. A leaf holds a partial witness: its siblings up to the top of
the open subtree it is in. Whenever two subtrees join, the witnesses of both sides grow by the other's root.
To spread this over tasks, each aligned block of leaves grows a tree of its own; the blocks' roots are
appended like leaves in the next pass, and so on until one root is left. A leaf's whole witness is its own
one followed by those of the blocks it lies in.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.llm.places import placed
from flowscope.session import scratch_path

BLOCK_LEVELS = 12
"""A block has two to this power leaves."""

ALONE, LEFT, RIGHT = 0, 1, 2
"""Where a node's sibling stands; a step of a witness is this byte and the sibling's 32 bytes."""
STEP_BYTES = 33


def record_digest(*fields: str | Column) -> Column:
    """Hex SHA-256 of a record: for each field its length in bytes, a colon and its text; a null is ``-``."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def joined_digest(*digests: str) -> str:
    """The hash of hex digests, one after the other."""
    return sha256("".join(digests).encode()).hexdigest()


class GrowingTree:
    """A tree that leaves are appended to, with every leaf's witness so far."""

    def __init__(self, leaves: int, levels: int):
        self.steps = np.zeros((leaves, levels, STEP_BYTES), np.uint8)
        #: Open subtrees from left to right: height, first leaf, root.
        self.open: list[tuple[int, int, str]] = []
        self.size = 0

    def append(self, digest: str) -> None:
        self.open.append((0, self.size, digest))
        self.size += 1
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            self._join()

    def close(self, height: int | None = None) -> str:
        """Join what is still open, up to ``height`` if it is given, and return the root."""
        while len(self.open) > 1 or (height is not None and self.open[0][0] < height):
            if len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
                self._join()
            else:
                level, first, root = self.open.pop()
                self.open.append((level + 1, first, joined_digest(root)))
        return self.open[0][2]

    def _join(self) -> None:
        level, middle, right = self.open.pop()
        _, first, left = self.open.pop()
        self._extend(first, middle, level, RIGHT, right)
        self._extend(middle, self.size, level, LEFT, left)
        self.open.append((level + 1, first, joined_digest(left, right)))

    def _extend(self, first: int, end: int, level: int, side: int, sibling: str) -> None:
        self.steps[first:end, level] = np.frombuffer(bytes([side]) + bytes.fromhex(sibling), np.uint8)


def _grown_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Grow a tree per block of ``nodes`` (group, place, members, digest): adds ``witness`` and the block's ``root``."""

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        several = block["members"][0].as_py() > 1 << levels
        tree = GrowingTree(block.num_rows, levels)
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        root = tree.close(levels if several else None)
        width = tree.open[0][0] * STEP_BYTES
        flat = np.ascontiguousarray(tree.steps.reshape(block.num_rows, levels * STEP_BYTES)[:, :width])
        ends = pa.py_buffer((np.arange(block.num_rows + 1) * width).astype(np.int32))
        witness = pa.BinaryArray.from_buffers(pa.binary(), block.num_rows, [None, ends, pa.py_buffer(flat)])
        block = block.drop_columns(["_block"]).append_column("witness", witness)
        return block.append_column("root", pa.array([root] * block.num_rows, pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    blocks = nodes.withColumn("_block", F.shiftright("place", levels))
    return blocks.groupBy("group", "_block").applyInArrow(grow, f"{fields}, witness binary, root string")


def _grown(nodes: DataFrame, levels: int) -> DataFrame:
    """Grow one tree per group: ``nodes`` with their whole ``witness`` and their group's ``root``."""
    spark = nodes.sparkSession
    path = scratch_path(spark, "merkle")
    _grown_blocks(nodes, levels).write.parquet(path)
    grown = spark.read.parquet(path)
    size = 1 << levels
    if grown.where(F.col("members") > size).isEmpty():
        return grown
    roots = grown.where(F.col("place") % size == 0).select(
        "group", F.shiftright("place", levels).alias("place"), F.ceil(F.col("members") / size).alias("members"), F.col("root").alias("digest")
    )
    above = _grown(roots, levels).select(
        F.col("group").alias("_group"), F.col("place").alias("_block"), F.col("witness").alias("_rest"), F.col("root").alias("_top")
    )
    block = (F.shiftright("place", levels) == F.col("_block")) & F.col("group").eqNullSafe(F.col("_group"))
    return grown.join(above, block).select(
        *[c for c in grown.columns if c not in ("witness", "root")],
        F.concat("witness", "_rest").alias("witness"),
        F.col("_top").alias("root"),
    )


def dataset_manifest(records: DataFrame, group: str, order: list[str], levels: int = BLOCK_LEVELS) -> DataFrame:
    """A witness for each of ``records``, whose hex digests are in column ``leaf``.

    Adds ``subroot`` (the root of the record's group), ``root`` (of the whole dataset) and ``witness``.
    Leaves ascend by ``order`` within a group and groups by ``group``, nulls first. Records that are equal
    in all of these are leaves side by side, in the order of their digests. Other columns are kept, but for
    ``place``, ``members``, ``digest``, ``witness``, ``subroot`` and ``root``, which are replaced. No records give no rows.
    """
    own = ("group", "place", "members", "digest", "witness", "subroot", "root")
    others = [c for c in records.columns if c not in own or c == group]
    named = records.select(F.col(group).alias("group"), F.col("leaf").alias("digest"), F.struct(*others).alias("record"))
    keys = ["group", *[f"record.{c}" for c in order], "digest"]
    # The last key spreads copies of one record over partitions; their order among themselves is all one.
    ordered = named.repartitionByRange(*keys, F.spark_partition_id()).sortWithinPartitions(*keys)
    leaves = _grown(placed(ordered, "group"), levels)
    tops = leaves.where("place = 0").select(F.lit(0).alias("all"), "group", F.col("root").alias("digest"))
    tops = placed(tops.repartitionByRange("group").sortWithinPartitions("group"), "all")
    tops = _grown(tops.select(F.col("all").alias("group"), F.col("group").alias("_named"), "place", "members", "digest"), levels)
    tops = tops.select("_named", F.col("witness").alias("_rest"), F.col("root").alias("_top"))
    return leaves.join(tops, F.col("group").eqNullSafe(F.col("_named"))).select(
        "record.*", F.col("root").alias("subroot"), F.col("_top").alias("root"), F.concat("witness", "_rest").alias("witness")
    )


def fold(digest: str, witness: bytes) -> str:
    """The root that follows from a leaf and its witness."""
    for at in range(0, len(witness), STEP_BYTES):
        side, sibling = witness[at], witness[at + 1 : at + STEP_BYTES].hex()
        parts = (digest,) if side == ALONE else (sibling, digest) if side == LEFT else (digest, sibling)
        digest = joined_digest(*parts)
    return digest


def siblings_digest(witness: bytes) -> str:
    """The hash of all siblings in a witness, from the leaf up."""
    steps = range(0, len(witness), STEP_BYTES)
    return joined_digest(*[witness[at + 1 : at + STEP_BYTES].hex() for at in steps if witness[at] != ALONE])


def verified(manifest: DataFrame, presented: str) -> DataFrame:
    """Check records as they are presented now (column ``presented``: hex digest) against a manifest.

    Replaces ``witness`` by ``proof_sha256``, ``folded_root`` (the root that follows from the presented digest)
    and ``verified``, which tells whether that is the manifest's root. A null digest gives a null root, not verified.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            witnesses = batch.column("witness").to_pylist()
            digests = batch.column(presented).to_pylist()
            proofs = [siblings_digest(w) for w in witnesses]
            roots = [None if d is None else fold(d, w) for d, w in zip(digests, witnesses, strict=True)]
            agree = [a == b for a, b in zip(roots, batch.column("root").to_pylist(), strict=True)]
            columns = [batch.column(c) for c in kept]
            made = [pa.array(proofs, pa.string()), pa.array(roots, pa.string()), pa.array(agree, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*columns, *made], [*kept, "proof_sha256", "folded_root", "verified"])

    kept = [c for c in manifest.columns if c not in ("witness", "proof_sha256", "folded_root", "verified")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in manifest.schema.fields if f.name in kept)
    return manifest.mapInArrow(check, f"{fields}, proof_sha256 string, folded_root string, verified boolean")
