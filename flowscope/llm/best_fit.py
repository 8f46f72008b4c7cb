"""Pack whole documents into as few token sequences as possible, by minimum bin slack.

Only a document longer than a sequence is cut, into full sequences and one shorter rest. Pieces are first counted
by length. Sequences are then filled one after the other: each takes the longest piece left, and a
subset-sum table over the lengths still available, kept as the bits of one integer, finds the pieces
that fill it best. The same choice repeats while its lengths last, so the plan's size depends on
the sequence length alone, not on the number of documents. Finally each piece takes the place that
the plan has for its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowscope.llm.places import placed
from flowscope.llm.text import file_encoder, text_slices, whole_texts

PIECES_SCHEMA = "doc_id long, piece int, start long, length int, ids_crc32 long"
PACKED_SCHEMA = f"{PIECES_SCHEMA}, sequence_id long, offset int"


def fullest_choice(counts: Mapping[int, int], space: int) -> list[tuple[int, int]]:
    """The (length, how many) of available pieces whose total comes closest to ``space`` without passing it.

    ``counts`` lists lengths from long to short; longer pieces are preferred where totals are equal.
    """
    reachable, window, steps = 1, (1 << space + 1) - 1, []
    for length, count in counts.items():
        if length > space or not count:
            continue
        steps.append((length, reachable))
        count, copies = min(count, space // length), 1
        while count:
            copies = min(copies, count)
            reachable |= reachable << length * copies & window
            count -= copies
            copies *= 2
        if reachable >> space:
            break
    total, chosen = reachable.bit_length() - 1, []
    for length, before in reversed(steps):
        used = 0
        while not before >> total & 1:
            total -= length
            used += 1
        if used:
            chosen.append((length, used))
    return chosen[::-1]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Where pieces go, given how many there are of each length.

    One row per stretch of pieces of one length: (length, number of the first piece, sequence of the first
    piece, offset). Each further piece of the stretch goes to the next sequence.
    """
    left = {length: counts[length] for length in sorted(counts, reverse=True)}
    taken = dict.fromkeys(left, 0)
    sequence, rows = 0, []
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        chosen = dict(fullest_choice(left, capacity - longest))
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(left[length] // used for length, used in chosen.items())
        offset = 0
        for length, used in chosen.items():
            for _ in range(used):
                rows.append((length, taken[length], sequence, offset))
                taken[length] += repeats
                offset += length
            left[length] -= used * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def document_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Encode whole texts, close each with ``end_id``, and cut those that are longer than a sequence."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in text_slices(batches):
            ids, bounds = encoder.encode(whole_texts(batch))
            totals = np.diff(bounds) + 1
            pieces = -(-totals // capacity)
            docs_of = np.repeat(np.arange(len(totals)), pieces)
            number = np.arange(len(docs_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = number * capacity
            lengths = np.minimum(totals[docs_of] - starts, capacity)
            from_ids = bounds[docs_of] + starts
            to_ids = np.minimum(from_ids + lengths, bounds[docs_of + 1])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(from_ids.tolist(), to_ids.tolist(), strict=True)]
            for last in (np.cumsum(pieces) - 1).tolist():
                sums[last] = zlib.crc32(end, sums[last])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(docs_of)),
                    pa.array(number, pa.int32()),
                    pa.array(starts),
                    pa.array(lengths, pa.int32()),
                    pa.array(sums, pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES_SCHEMA)


def pack_whole_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text) with its sequence and its offset there.

    A null text counts as empty and gives a piece of one token. Repeated rows and null ids are packed
    like any others; no rows give no pieces. Other columns are ignored.
    """
    pieces = placed(document_pieces(docs, tokenizer_path, end_id, capacity).sortWithinPartitions("length"), "length")
    # At most one row per possible length.
    counts = {row.length: row.members for row in pieces.select("length", "members").distinct().collect()}
    plan = plan_sequences(counts, capacity)
    # Lengths one after the other in a single numbering, so that one search finds a piece's stretch.
    base = np.zeros(capacity + 2, np.int64)
    for length, count in counts.items():
        base[length + 1] = count
    base = np.cumsum(base)
    firsts = base[plan[:, 0]] + plan[:, 1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = base[batch.column("length").to_numpy()] + batch.column("place").to_numpy()
            stretch = np.searchsorted(firsts, numbers, side="right") - 1
            sequences = plan[stretch, 2] + numbers - firsts[stretch]
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequences), pa.array(plan[stretch, 3], pa.int32())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return pieces.drop("members").mapInArrow(assign, PACKED_SCHEMA)
