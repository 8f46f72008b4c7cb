"""Capture files of any size, decoded in byte ranges by many tasks.

A capture has no marks between its records: each one says only where the next begins. So every range first guesses its first record
from headers that look right and lead to one another, and walks to the first record after its end. The ranges' ends
must then meet: a range whose guess isn't where the range before it arrived is walked again from there, until
all meet. Only then are frames numbered and decoded. The rows are the same for any size of the ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowscope.session import cut_lineage
from flowscope.sources.captures import (
    DECODED_SCHEMA,
    GLOBAL_HEADER_BYTES,
    RECORD_HEADER_BYTES,
    frame_batches,
    pcap_layout,
    record_starts,
    rejection_batch,
)

RANGE_BYTES = 64 << 20
OPENING_BYTES = 1 << 18
"""Opening a file takes about as long as reading this much of it."""
CHUNK_BYTES = 4 << 20
LARGEST_GUESSED = 1 << 18
"""Captured bytes of a record that a guess accepts, the most that capture tools write. Others are still read."""
GUESS_CHAIN = 5
GUESSED_BYTES = 1 << 20

WALKED_SCHEMA = "path string, size long, begin long, until long, first long, next long, frames long, reason string"
WALKED = pa.schema(
    [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (f.split() for f in WALKED_SCHEMA.split(", "))]
)


def opened(path: str) -> pa.NativeFile:
    """A file for reading at any position, on any storage that Arrow knows."""
    # Spark names local files file:/folder/name.
    where = "/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else path
    store, inner = fs.FileSystem.from_uri(where)
    return store.open_input_file(inner)


def guessed_record(data: bytes, order: str, end: int) -> int | None:
    """The first position before ``end`` at which a few record headers in a row look right."""
    flat = np.frombuffer(data, np.uint8).astype(np.uint32)
    shifts = (0, 8, 16, 24) if order == "<" else (24, 16, 8, 0)
    words = sum(flat[i : len(flat) - 3 + i] << s for i, s in enumerate(shifts))
    count = len(words) - RECORD_HEADER_BYTES + 4
    if count <= 0:
        return None
    micros, captured, original = (words[at : at + count] for at in (4, 8, 12))
    right = (micros < 1_000_000) & (captured > 0) & (captured <= LARGEST_GUESSED) & (captured <= original)
    for start in np.flatnonzero(right[:end]).tolist():
        at = start
        for _ in range(GUESS_CHAIN):
            at += RECORD_HEADER_BYTES + int(captured[at])
            if at >= count:
                return start
            if not right[at]:
                break
        else:
            return start
    return None


def first_guess(source: pa.NativeFile, size: int, order: str, begin: int, until: int) -> int | None:
    """Where the first record of a range seems to begin, looked for in a megabyte at a time."""
    ahead = GUESS_CHAIN * (LARGEST_GUESSED + RECORD_HEADER_BYTES)
    for at in range(begin, until, GUESSED_BYTES):
        found = guessed_record(source.read_at(min(GUESSED_BYTES + ahead, size - at), at), order, min(GUESSED_BYTES, until - at))
        if found is not None:
            return at + found
    return None


def walked_chunks(source: pa.NativeFile, size: int, order: str, at: int, until: int) -> Iterator[tuple[bytes, list[int], int]]:
    """Chunks of a file, the records in them that begin before ``until``, and where the next record begins."""
    wanted = CHUNK_BYTES
    while at < until and at + RECORD_HEADER_BYTES <= size:
        data = source.read_at(min(wanted, size - at), at)
        starts, following = record_starts(data, order, 0, until - at)
        if not starts and at + len(data) >= size:
            return
        # A record that is longer than the chunk needs a larger one.
        wanted = CHUNK_BYTES if starts else wanted * 2
        at += following
        if starts:
            yield data, starts, at


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the records of each range, from ``first`` if it is known, and find where the range after it begins."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            with opened(row["path"]) as source:
                order, _, reason = pcap_layout(source.read_at(GLOBAL_HEADER_BYTES, 0))
                first, until, size = row["first"], row["until"], row["size"]
                if reason is None and first is None:
                    first = first_guess(source, size, order, row["begin"], until)
                frames, following = 0, first
                if reason is None and first is not None:
                    for _, starts, following in walked_chunks(source, size, order, first, until):
                        frames += len(starts)
                if reason is not None or first is not None and following < until:
                    # Nothing follows in a file that is rejected, or after a record that is cut off.
                    following = size
            rows.append(row | {"first": first, "next": following, "frames": frames, "reason": reason if row["begin"] == 0 else None})
        yield pa.RecordBatch.from_pylist(rows, schema=WALKED)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            if row["reason"] is not None:
                yield rejection_batch(row["path"], row["reason"])
                continue
            with opened(row["path"]) as source:
                order, link, _ = pcap_layout(source.read_at(GLOBAL_HEADER_BYTES, 0))
                number = row["before"] + 1
                for data, starts, _ in walked_chunks(source, row["size"], order, row["first"], row["until"]):
                    yield from frame_batches(row["path"], data, starts, order, link, number)
                    number += len(starts)


def _spread(ranges: DataFrame) -> DataFrame:
    """Deal out ranges so that large ones have a task each and many small files share one."""
    work = F.sum(F.col("until") - F.col("begin") + OPENING_BYTES)
    count, total = ranges.agg(F.count("*"), F.coalesce(work, F.lit(0))).first()
    least = min(count, ranges.sparkSession.sparkContext.defaultParallelism)
    return ranges.repartition(max(1, least, math.ceil(total / RANGE_BYTES)))


def joined_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """The byte ranges of ``files`` (path, length) with the records that truly begin in each, and the frames before them."""
    begins = F.explode(F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes))).alias("begin")
    ranges = files.select("path", F.col("length").alias("size"), begins)
    ranges = ranges.withColumn("until", F.least(F.col("begin") + range_bytes, "size"))
    ranges = ranges.withColumn("first", F.when(F.col("begin") == 0, F.lit(GLOBAL_HEADER_BYTES)).cast("long"))
    walked = cut_lineage(_spread(cut_lineage(ranges)).mapInArrow(_walk, WALKED_SCHEMA))
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    names = walked.columns
    while True:
        # Where the records before a range lead; further than its end, if one record covers it all.
        due = walked.withColumn("due", F.coalesce(F.max("next").over(earlier), "first"))
        covered = F.coalesce(F.col("due") >= F.col("until"), F.lit(False)) & (F.col("begin") > 0)
        due = cut_lineage(due.withColumn("covered", covered))
        wrong = F.when(F.col("covered"), F.col("next").isNotNull()).otherwise(~F.col("due").eqNullSafe(F.col("first")))
        if due.where(wrong).isEmpty():
            break
        right = due.where(~wrong).select(names)
        emptied = due.where(wrong & F.col("covered")).withColumns(
            {"first": F.lit(None).cast("long"), "next": F.lit(None).cast("long"), "frames": F.lit(0).cast("long")}
        )
        again = due.where(wrong & ~F.col("covered")).select("path", "size", "begin", "until", F.col("due").alias("first"))
        again = _spread(again).mapInArrow(_walk, WALKED_SCHEMA)
        walked = cut_lineage(right.unionByName(emptied.select(names)).unionByName(again))
    return walked.withColumn("before", F.coalesce(F.sum("frames").over(earlier), F.lit(0)))


def decode_capture_files(spark: SparkSession, folder: str, pattern: str = "*.pcap", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Frames and rejections of all capture files under ``folder``, as ``captures.decode_captures`` gives them.

    Files are listed, not loaded: a task holds a few megabytes, whatever a file's size. Spark lists no
    empty files, so that these give no row.
    """
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(folder)
    ranges = joined_ranges(found.select("path", "length"), range_bytes)
    wanted = cut_lineage(ranges.where("frames > 0 OR reason IS NOT NULL"))
    return _spread(wanted).mapInArrow(_decode, DECODED_SCHEMA)
