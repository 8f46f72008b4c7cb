"""SimHash near-duplicates, found with BK-trees.

A text's fingerprint has a bit set where more than half of its shingles' hashes do. Fingerprints within a small Hamming
distance of each other are linked. If 64 bits are cut into two bands more than the distance, linked
fingerprints agree in two bands at least, so each pair of bands deals fingerprints into shards that
keep linked ones together. Each shard becomes a BK-tree, whose children are keyed by their distance
to the parent, and a search follows only the edges within the radius. A shard with many
fingerprints is cut into several trees, each sent to all blocks of the shard's fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.groups import block_pairs, components, gathered_units, spanning_links, unit_tables
from flowscope.llm.text import lowered_words, text_slices, whole_texts
from flowscope.session import scratch_path

HASH_SEED = 42
SHINGLE_BLOCK = 1 << 17


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The 64-bit fingerprint of each text; 0 without words. Shorter texts are one shingle."""
    words, bounds = lowered_words(texts)
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    data = b" ".join(words.cast(pa.binary()).to_pylist())
    counts = np.diff(bounds)
    shingles = np.where(counts > 0, np.maximum(1, counts - shingle_words + 1), 0)
    ends = np.concatenate([[0], np.cumsum(shingles)])
    firsts = np.repeat(bounds[:-1] - ends[:-1], shingles) + np.arange(ends[-1])
    lasts = firsts + np.repeat(np.minimum(counts, shingle_words), shingles)
    bits = np.zeros((len(texts), 64), np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(firsts), SHINGLE_BLOCK):
        stop = min(at + SHINGLE_BLOCK, len(firsts))
        spans = zip(starts[firsts[at:stop]].tolist(), (starts[lasts[at:stop]] - 1).tolist(), strict=True)
        hashes = np.frombuffer(b"".join([digest(data[a:b], HASH_SEED) for a, b in spans]), np.uint8)
        low, high = np.searchsorted(ends, at, side="right") - 1, np.searchsorted(ends, stop)
        inside = np.arange(low, high)[shingles[low:high] > 0]
        parts = np.add.reduceat(np.unpackbits(hashes).reshape(-1, 64), np.maximum(ends[inside] - at, 0), axis=0, dtype=np.int32)
        bits[inside] += parts
    packed = np.packbits(bits * 2 > shingles[:, None], axis=1)
    return packed.view(">u8").ravel().astype(np.uint64).view(np.int64)


class DistanceTree:
    """A BK-tree of distinct 64-bit values."""

    def __init__(self, values: list[int]):
        self.values, self.children = values, [{} for _ in values]
        for new in range(1, len(values)):
            value, at = values[new], 0
            while (below := self.children[at].setdefault((value ^ values[at]).bit_count(), new)) != new:
                at = below

    def within(self, value: int, radius: int) -> list[int]:
        """Stored values that differ from ``value`` in up to ``radius`` bits."""
        found, waiting = [], [0] if self.values else []
        while waiting:
            at = waiting.pop()
            distance = (value ^ self.values[at]).bit_count()
            if distance <= radius:
                found.append(self.values[at])
            children = self.children[at]
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    waiting.append(children[edge])
        return found


def band_masks(radius: int) -> list[int]:
    """Masks of each pair of bands; values that differ in up to ``radius`` bits agree under one of them."""
    edges = np.linspace(0, 64, radius + 3).astype(int).tolist()
    bands = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(bands, 2)]


def close_links(values: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Links (a, b) that connect all of ``values`` (fingerprint: long, distinct) within ``radius`` bits."""
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in band_masks(radius)]
    shard = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)]))
    sharded = values.select("fingerprint", shard.alias("shard")).select("fingerprint", "shard.mask", "shard.bits")
    keys = ["mask", "bits", "low", "high"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in unit_tables(batches, keys):
            own, low = unit.column("own").to_numpy(), unit.column("low")[0].as_py()
            held = unit.column("fingerprint").to_numpy()
            # Bits are compared as unsigned numbers.
            tree = DistanceTree(held[own == low].view(np.uint64).tolist())
            asked = held if unit.column("high")[0].as_py() == low else held[own != low]
            pairs = [(v, w) for v in asked.view(np.uint64).tolist() for w in tree.within(v, radius) if v != w]
            found = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            links = np.array(spanning_links(found[:, 0], found[:, 1]), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    units = gathered_units(block_pairs(sharded, ["mask", "bits"], "fingerprint", tree_size), keys)
    return units.mapInArrow(search, "a long, b long")


def fingerprinted(docs: DataFrame, keys: list[str], shingle_words: int) -> DataFrame:
    """The fingerprint of each row of ``docs`` (text, and ``keys``: long), stored with its keys."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=4 << 20):
            found = pa.array(fingerprints(whole_texts(batch), shingle_words))
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), found], [*keys, "fingerprint"])

    path = scratch_path(docs.sparkSession, "fingerprints")
    schema = ", ".join(f"{name} long" for name in [*keys, "fingerprint"])
    docs.select(*keys, "text").mapInArrow(hashed, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def with_components(values: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Add to ``values`` (fingerprint: long, distinct) the ``component`` that links within ``radius`` bits lead to."""
    linked = components(close_links(values.select("fingerprint"), radius, tree_size)).withColumnRenamed("a", "fingerprint")
    return values.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, tree_size: int = 4096) -> DataFrame:
    """Fingerprint and near-duplicate component of each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the row's own included. A null text has no words;
    texts without words share fingerprint 0 and are linked like others. Repeated rows stay and share
    a component. Rows with a null id get the smallest id of their component, or null if it has none.
    """
    marked = fingerprinted(docs, ["doc_id"], shingle_words)
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = with_components(values, radius, tree_size)
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 2, tree_size: int = 4096) -> DataFrame:
    """``docs`` without near-duplicates: of each component the row with the smallest doc_id stays.

    A row without doc_id stays only if no row of its component has one. Rows that share an id, or have none, are
    documents of their own: only their texts decide what is removed. Columns stay as they are.
    """
    # Stored with a number for each row, since doc_id need not tell rows apart.
    path = scratch_path(docs.sparkSession, "numbered-documents")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    marked = fingerprinted(numbered.select("row", "doc.doc_id", "doc.text"), ["row", "doc_id"], shingle_words)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    values = marked.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = with_components(values, radius, tree_size).groupBy("component").agg(F.min("first").alias("first")).select("first.row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")
