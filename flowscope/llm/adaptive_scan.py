"""Nearest neighbours by an adaptive scan over dimensions.

Vectors are dealt to lists by their nearest centre; a query probes the lists nearest to it. Within a
list, rotated vectors are read in blocks of columns. After a block, the partial squared distance of
a candidate estimates its whole distance; a candidate whose estimate is significantly beyond the
worst neighbour found so far is abandoned. What is left gets its exact cosine on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.groups import gathered_units, unit_tables
from flowscope.llm.vectors import comparable, matrix, sampled_vectors, unit_rows

COLUMNS = 16
"""Dimensions read before each test."""
SEEDS = 256
"""Vectors of a list whose whole distances set the first limit."""
CELLS = 1 << 20
"""Distances held at a time."""
SPARSE = 16
"""Once at most one in this many distances is left, they are followed one by one."""
PAIRS = 1 << 16
"""Pairs of vectors whose cosines are computed at a time."""
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def fitted_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` lists by spherical k-means."""
    centres = sample[:: max(1, len(sample) // count)][:count]
    for _ in range(rounds):
        nearest = np.concatenate([(sample[i : i + 2048] @ centres.T).argmax(axis=1) for i in range(0, len(sample), 2048)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 1e-9, sums / np.maximum(sizes, 1e-9), centres)
    return centres


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation, after which any few columns are a fair sample of a distance."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def scan_block(rows: np.ndarray, queries: np.ndarray, worst: np.ndarray, doubt: float) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the queries and rows (both rotated) that may be near each other.

    ``worst`` is the largest squared distance that each query allows. ``doubt`` is how many standard errors an
    estimate from the columns read so far must lie beyond it for a row to be abandoned.
    """
    width = queries.shape[1]
    partial, left = np.zeros((len(queries), len(rows))), np.ones((len(queries), len(rows)), bool)
    pairs = None
    for start in range(0, width, COLUMNS):
        read = min(start + COLUMNS, width)
        limit = worst * (1 + doubt * ((1 - read / width) / read) ** 0.5) ** 2 + 1e-9
        some, others = queries[:, start:read], rows[:, start:read]
        if pairs is None:
            partial += (some * some).sum(axis=1)[:, None] + (others * others).sum(axis=1) - 2 * (some @ others.T)
            left &= partial * (width / read) <= limit[:, None]
            if np.count_nonzero(left) * SPARSE <= left.size:
                pairs = np.nonzero(left)
                partial = partial[pairs]
        else:
            apart = others[pairs[1]] - some[pairs[0]]
            partial = partial + np.einsum("ij,ij->i", apart, apart)
            near = partial * (width / read) <= limit[pairs[0]]
            pairs, partial = (pairs[0][near], pairs[1][near]), partial[near]
    return np.nonzero(left) if pairs is None else pairs


def allowed_distances(seeds: np.ndarray, names: np.ndarray, queries: np.ndarray, ids: np.ndarray, wanted: int) -> np.ndarray:
    """The squared distance of each query's ``wanted``-th nearest seed with another id; infinite if there are fewer."""
    if len(seeds) < wanted:
        return np.full(len(queries), np.inf)
    apart = (queries * queries).sum(axis=1)[:, None] + (seeds * seeds).sum(axis=1) - 2 * (queries @ seeds.T)
    apart[names == ids[:, None]] = np.inf
    return np.partition(apart, wanted - 1, axis=1)[:, wanted - 1]


def nearest_in_list(rows: np.ndarray, names: np.ndarray, queries: np.ndarray, ids: np.ndarray, wanted: int, doubt: float) -> Iterator[tuple]:
    """Arrays of query ids, the names of their ``wanted`` nearest rows and the cosines, for some queries at a time."""
    turn = rotation(rows.shape[1])
    turned, turned_queries = rows @ turn, queries @ turn
    _, first, codes = np.unique(names, return_index=True, return_inverse=True)
    # One more than needed, in case the query's own id is among them.
    seeds = np.sort(first)[: SEEDS + 1]
    step = max(1, CELLS // len(rows))
    for start in range(0, len(queries), step):
        own, some = ids[start : start + step], turned_queries[start : start + step]
        worst = allowed_distances(turned[seeds], names[seeds], some, own, wanted)
        at, left = scan_block(turned, some, worst, doubt)
        other = names[left] != own[at]
        at, left = at[other], left[other]
        parts = [slice(i, i + PAIRS) for i in range(0, len(at), PAIRS)]
        scores = np.concatenate([np.zeros(0), *((rows[left[p]] * queries[start + at[p]]).sum(axis=1) for p in parts)])
        best = np.lexsort((names[left], -scores, at))
        # An id counts once for a query, with its best vector.
        best = best[np.sort(np.unique(at[best] * len(names) + codes[left[best]], return_index=True)[1])]
        best = best[np.arange(len(best)) - np.searchsorted(at[best], at[best]) < wanted]
        yield own[at[best]], names[left[best]], scores[best]


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    wanted: int = 5,
    list_rows: int = 2000,
    max_lists: int = 1024,
    probed_share: float = 0.7,
    sample_rows: int = 20_000,
    block_rows: int = 8192,
    doubt: float = 3.0,
) -> DataFrame:
    """The ``wanted`` vectors with the largest cosine for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; a vector is no neighbour of a query with the same id. Ties go to the smaller
    vec_id. Centres are fitted on ``sample_rows`` vectors; every vector is indexed, and ``probed_share`` of the
    lists is searched, more if they hold too few vectors. Rows with a null id, and vectors that are null, zero or hold
    null or non-finite components, take no part; vectors of another length than a query's are not compared with it.
    Repeated rows count once. If an id has several vectors, in either table, the largest cosine of a pair of ids is its score.
    """
    spark = vectors.sparkSession
    ready = [
        rows.where(comparable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding", F.size("embedding").alias("width"))
        for rows in (vectors, queries)
    ]
    total = ready[0].count()
    lists = int(np.clip(total // list_rows, 1, max_lists))
    centres = {w: fitted_centres(s, min(lists, len(s))) for w, s in sampled_vectors(ready[0], "embedding", sample_rows).items()}
    shared = spark.sparkContext.broadcast(centres)

    def dealt(sizes: dict[tuple[int, int], int] | None):
        """Add the list of a vector, or with ``sizes`` all lists that a query probes."""

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                named: list = [None] * batch.num_rows
                widths = batch.column("width").to_numpy()
                for width in np.unique(widths).tolist():
                    at = np.flatnonzero(widths == width)
                    known = shared.value.get(width)
                    if known is None:  # lengths so rare that the sample has none of them share one list
                        found = [[0]] * len(at)
                    else:
                        near = unit_rows(matrix(batch.column("embedding").take(pa.array(at)), width)) @ known.T
                        if sizes is None:
                            found = near.argmax(axis=1)[:, None].tolist()
                        else:
                            order = np.argsort(-near, axis=1)
                            held = np.cumsum(np.array([sizes.get((width, i), 0) for i in range(len(known))])[order], axis=1)
                            least = np.maximum(int(np.ceil(probed_share * len(known))), (held <= wanted).sum(axis=1) + 1)
                            found = [row[:n].tolist() for row, n in zip(order, least, strict=True)]
                    for i, probes in zip(at.tolist(), found, strict=True):
                        named[i] = probes
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(named, pa.list_(pa.int32()))], [*batch.schema.names, "lists"])

        return deal

    schema = "vec_id long, embedding array<float>, width int, lists array<int>"
    ready = [rows.withColumn("embedding", F.col("embedding").cast("array<float>")) for rows in ready]
    placed = ready[0].mapInArrow(dealt(None), schema).withColumn("list", F.col("lists")[0]).drop("lists")
    # One row per list, and max_lists of them at most for each length. An id counts in one of its lists.
    ids = placed.groupBy("width", "vec_id").agg(F.min("list").alias("list"))
    sizes = {(r.width, r.list): r["count"] for r in ids.groupBy("width", "list").count().collect()}
    asked = ready[1].dropDuplicates(["vec_id", "embedding"]).mapInArrow(dealt(sizes), schema).withColumn("list", F.explode("lists")).drop("lists")
    asked_sizes = asked.groupBy("width", "list").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("asked_blocks"))
    held_sizes = placed.groupBy("width", "list").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("held_blocks"))
    # The small side by far: queries are few before they are dealt to their lists, but not after.
    blocks = F.broadcast(held_sizes.join(asked_sizes, ["width", "list"]))

    def spread(rows: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        """Each block of a list meets each block of its queries."""
        cut = rows.join(blocks, ["width", "list"]).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int"))
        cut = cut.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
        return cut.select("width", "list", "held", "asked", F.lit(query).alias("query"), "vec_id", "embedding")

    keys = ["width", "list", "held", "asked"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in unit_tables(batches, keys):
            width = unit.column("width")[0].as_py()
            is_query = unit.column("query").to_numpy(zero_copy_only=False)
            ids = unit.column("vec_id").to_numpy()
            rows = unit_rows(matrix(unit.column("embedding"), width))
            if is_query.all() or not is_query.any():
                continue
            for found in nearest_in_list(rows[~is_query], ids[~is_query], rows[is_query], ids[is_query], wanted, doubt):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    both = spread(placed, "held", "asked", False).unionByName(spread(asked, "asked", "held", True))
    found = gathered_units(both, keys).mapInArrow(search, FOUND_SCHEMA).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
