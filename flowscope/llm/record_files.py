"""Token sequences in length-delimited binary record files, with a separate offset index.

A record is the payload's length (8 bytes), a masked checksum of those 8 bytes, the payload and a
masked checksum of the payload. Numbers are little-endian; checksums are CRC-32C, masked so that a
checksum stored inside data is not taken for its own. This is the TFRecord format, so its readers can
open the files. The payload holds token ids of 2 or 4 bytes each. The index is a Parquet table with one row per record: its
document, file, byte offset, length, and the tokens of all documents before it. It allows reads in
any order without scanning the files.

Files go to a folder that all executors share. A task that is run again writes new files, and the
index names only those of the attempt that counted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.checksums import masked_checksums
from flowscope.llm.text import file_encoder, text_slices, whole_texts

FRAME_BYTES = 16
"""Bytes of a record beside its payload: 12 before it and 4 after it."""
READ_BYTES = 8 << 20
"""Bytes of records that a task reads before it checks them together."""
INDEX_SCHEMA = "doc_id long, file string, offset long, id_bytes int, n_tokens long, before long"


def framed(payloads: list[bytes]) -> list[bytes]:
    """Each payload as a record."""
    sizes = [len(p).to_bytes(8, "little") for p in payloads]
    heads, tails = (masked_checksums(parts).astype("<u4").tobytes() for parts in (sizes, payloads))
    return [
        b"".join((size, heads[at : at + 4], payload, tails[at : at + 4]))
        for at, size, payload in zip(range(0, len(heads), 4), sizes, payloads, strict=True)
    ]


def unframed(records: list[bytes]) -> list[bytes]:
    """The payload of each record; raises ValueError if one is cut off or damaged."""
    if any(len(r) < FRAME_BYTES or int.from_bytes(r[:8], "little") != len(r) - FRAME_BYTES for r in records):
        raise ValueError("a record is cut off, or its length is damaged")
    payloads = [r[12:-4] for r in records]
    stored = np.frombuffer(b"".join([r[8:12] + r[-4:] for r in records]), "<u4").reshape(-1, 2)
    made = np.stack([masked_checksums([r[:8] for r in records]), masked_checksums(payloads)], axis=1)
    if (stored != made).any():
        raise ValueError("a record is damaged")
    return payloads


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None, file_bytes: int = 128 << 20
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them in ascending doc_id order; returns the index.

    Every text is encoded whole, a null text as an empty one, and ``end_id`` is appended. Rows with
    equal or null ids are kept, nulls first. No rows give an empty index. Other columns are ignored.
    A file ends at the first record that brings it to ``file_bytes``.
    """
    records, index = f"{folder}/records", f"{folder}/index"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer_path)
        store, root = fs.FileSystem.from_uri(records)
        store.create_dir(root, recursive=True)
        out, name, offset, before = None, "", 0, 0
        end = np.array([] if end_id is None else [end_id], "<u4")
        for batch in text_slices(batches):
            ids, bounds = encoder.encode(whole_texts(batch))
            owned = [np.concatenate([ids[a:b], end]) for a, b in zip(bounds, bounds[1:], strict=False)]
            widths = [4 if own.size and own.max() > 0xFFFF else 2 for own in owned]
            written = framed([own.astype(f"<u{width}").tobytes() for own, width in zip(owned, widths, strict=True)])
            rows: list[tuple] = []
            for doc_id, own, width, record in zip(batch.column("doc_id").to_pylist(), owned, widths, written, strict=True):
                if out is None:
                    name, offset, before = f"{uuid.uuid4().hex}.rec", 0, 0
                    out = store.open_output_stream(f"{root}/{name}")
                out.write(record)
                rows.append((doc_id, name, offset, width, len(own), before))
                offset += len(record)
                before += len(own)
                if offset >= file_bytes:
                    out.close()
                    out = None
            names = ("doc_id", "file", "offset", "id_bytes", "n_tokens", "before")
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
        if out is not None:
            out.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(index)
    return read_index(docs.sparkSession.read.parquet(index))


def read_index(written: DataFrame) -> DataFrame:
    """The index with ``start``: the tokens of all documents before a record, over all files."""
    files = written.groupBy("file").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n_tokens").alias("tokens")
    )
    # One row per file: a few thousand rows for terabytes of records.
    earlier = Window.orderBy(F.col("first").asc_nulls_first(), F.col("last").asc_nulls_first(), "file")
    base = files.select("file", (F.sum("tokens").over(earlier) - F.col("tokens")).alias("base"))
    return written.join(base, "file").select(
        "doc_id", "file", "offset", "id_bytes", "n_tokens", (F.col("base") + F.col("before")).alias("start")
    )


def read_token_records(index: DataFrame, folder: str, schema: str, summarise, task_tokens: int = 8 << 20) -> DataFrame:
    """Read the records that ``index`` names and return ``summarise(ids)`` for each.

    ``index`` may be any selection or order of index rows. ``summarise`` turns an array of ids into a
    tuple of the columns in ``schema``, which follow doc_id and start. A damaged record raises an error.
    """
    records = f"{folder}/records"
    total = index.agg(F.sum("n_tokens")).first()[0] or 0
    names = ["doc_id", "start", *(part.split()[0] for part in schema.split(","))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(records)
        name, stream = None, None
        for batch in batches:
            rows, found, held = batch.to_pylist(), [], 0
            for number, row in enumerate(rows, 1):
                if row["file"] != name:
                    name, stream = row["file"], store.open_input_file(f"{root}/{row['file']}")
                if stream.tell() != row["offset"]:
                    stream.seek(row["offset"])
                found.append(stream.read(row["n_tokens"] * row["id_bytes"] + FRAME_BYTES))
                held += len(found[-1])
                if held >= READ_BYTES or number == len(rows):
                    own = rows[number - len(found) : number]
                    ids = [np.frombuffer(p, f"<u{r['id_bytes']}").astype("<u4") for r, p in zip(own, unframed(found), strict=True)]
                    made = [(r["doc_id"], r["start"], *summarise(i)) for r, i in zip(own, ids, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made, strict=True)], names)
                    found, held = [], 0

    spread = index.repartitionByRange(max(1, total // task_tokens), "file", "offset").sortWithinPartitions("file", "offset")
    return spread.mapInArrow(read, f"doc_id long, start long, {schema}")
