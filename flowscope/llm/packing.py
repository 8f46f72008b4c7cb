"""Pack tokenised documents into training windows of several context sizes.

Each document's tokens fill whole windows of the largest size first; what is left over is routed to
the smallest size that holds it. Windows are then packed from the largest size down: a window opens with the
longest piece still waiting, and its gap is filled from shorter pieces, whole ones while any fits,
then one cut to the exact length. Every window but the last of a slice is full.

Windows of one size are dealt to step groups so that each group gets a similar attention cost.
Packing works on slices of a task's own documents, so no rows are shuffled and memory is bounded.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flowscope.llm.text import file_encoder, text_slices, whole_texts

SIZES = (1024, 512, 256, 128)
PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context int, step_group long"
)


def pack_lengths(lengths: Sequence[int], sizes: Sequence[int] = SIZES) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows for documents of these token counts: (context size, pieces of (document, start, length)).

    Each token lies in exactly one piece. Only the last window may be short of its size.
    """
    largest = max(sizes)
    upward = sorted(sizes)
    windows: list[tuple[int, list[tuple[int, int, int]]]] = []
    waiting: list[tuple[int, int, int]] = []
    for doc, total in enumerate(lengths):
        full = total // largest * largest
        windows += [(largest, [(doc, at, largest)]) for at in range(0, full, largest)]
        if total > full:
            waiting.append((total - full, doc, full))
    waiting.sort()
    while waiting:
        size, doc, start = waiting.pop()
        context = next(c for c in upward if c >= size)
        pieces, gap = [(doc, start, size)], context - size
        while gap and waiting:
            fits = bisect_right(waiting, gap, key=lambda piece: piece[0])
            size, doc, start = waiting.pop(max(0, fits - 1))
            used = min(size, gap)
            pieces.append((doc, start, used))
            gap -= used
            if size > used:
                insort(waiting, (size - used, doc, start + used))
        windows.append((context, pieces))
    return windows


def step_groups(windows: list[tuple[int, list[tuple[int, int, int]]]], group_size: int) -> np.ndarray:
    """A step group for each window: one context size each, similar attention cost, even counts."""
    contexts = np.array([c for c, _ in windows], np.int64)
    costs = np.array([sum(n * n for _, _, n in pieces) for _, pieces in windows], np.int64)
    groups, used = np.zeros(len(windows), np.int64), 0
    for context in np.unique(contexts)[::-1]:
        members = np.flatnonzero(contexts == context)
        count = -(-len(members) // group_size)
        turn, seat = np.divmod(np.arange(len(members)), count)
        groups[members[np.argsort(-costs[members], kind="stable")]] = used + np.where(turn % 2, count - 1 - seat, seat)
        used += count
    return groups


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, sizes: Sequence[int] = SIZES, group_size: int = 64
) -> DataFrame:
    """One row per packed piece of ``docs`` (doc_id, text), each text encoded whole and closed by ``end_id``.

    A null text counts as empty and gives a piece of one token. Repeated rows and null ids are packed
    like any others; no rows give no pieces. Other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer_path)
        sequence = step = TaskContext.get().partitionId() << 33
        end = np.array([end_id], "<u4").tobytes()
        for batch in text_slices(batches):
            ids, bounds = encoder.encode(whole_texts(batch))
            totals = np.diff(bounds) + 1
            windows = pack_lengths(totals.tolist(), sizes)
            groups = step_groups(windows, group_size)
            rows: list[tuple] = []
            for number, (context, pieces) in enumerate(windows):
                offset = 0
                for doc, start, length in pieces:
                    at = bounds[doc] + start
                    crc = zlib.crc32(ids[at : min(at + length, bounds[doc + 1])])
                    if start + length == totals[doc]:
                        crc = zlib.crc32(end, crc)
                    rows.append((doc, start, length, crc, totals[doc], sequence + number, offset, context, step + groups[number]))
                    offset += length
            sequence += len(windows)
            step += int(groups.max()) + 1
            columns = np.array(rows, np.int64).T
            names = [part.split()[0] for part in PIECES_SCHEMA.split(", ")]
            arrays = [batch.column("doc_id").take(pa.array(columns[0])), *map(pa.array, columns[1:])]
            arrays[7] = arrays[7].cast(pa.int32())
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES_SCHEMA)
