"""Capture files (classic pcap) decoded into one row per frame, on the executors.

Input is a table in Spark's ``binaryFile`` layout (path, modification_time, length,
content), e.g. ``spark.read.format("binaryFile").load(dir)``. Each task decodes the files of its
partition with ``mapInArrow``. A file of many megabytes is better read in parts, see ``capture_ranges``. Only the fixed headers the flow features need are read: record
time and captured length, the IPv4 protocol byte, the TCP or UDP destination port and
the TCP flags byte.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# First four bytes of a classic microsecond-resolution pcap file, per byte order.
PCAP_MAGIC_LE = b"\xd4\xc3\xb2\xa1"
PCAP_MAGIC_BE = b"\xa1\xb2\xc3\xd4"
LINKTYPE_ETHERNET = 1
LINKTYPE_RAW_IPV4 = 101
ETHERTYPE_IPV4 = 0x0800
ETHERTYPE_VLAN = 0x8100
IPPROTO_TCP = 6
IPPROTO_UDP = 17
GLOBAL_HEADER_BYTES = 24
RECORD_HEADER_BYTES = 16
BATCH_FRAMES = 1 << 16

DECODED_SCHEMA = (
    "path string, frame_no bigint, ts timestamp, length int, protocol int, dst_port int, "
    "tcp_flags int, reject_reason string"
)
FRAME_COLUMNS = ["path", "frame_no", "ts", "length", "protocol", "dst_port", "tcp_flags"]


def pcap_layout(content: bytes) -> tuple[str, int, str | None]:
    """Byte order and link type of a capture file, and the reason it is rejected, if it is."""
    if len(content) < GLOBAL_HEADER_BYTES:
        return "", 0, "too short for a pcap header"
    order = {PCAP_MAGIC_LE: "<", PCAP_MAGIC_BE: ">"}.get(content[:4])
    if order is None:
        return "", 0, "not a classic microsecond pcap file"
    link = struct.unpack_from(order + "I", content, 20)[0]
    known = link in (LINKTYPE_ETHERNET, LINKTYPE_RAW_IPV4)
    return order, link, None if known else f"unsupported link type {link}"


def record_starts(data: bytes, order: str, at: int, end: int) -> tuple[list[int], int]:
    """Where the whole records begin that begin in ``data[at:end]``, and where the next one does."""
    captured = struct.Struct(order + "I").unpack_from
    starts = []
    while at < end and at + RECORD_HEADER_BYTES <= len(data):
        following = at + RECORD_HEADER_BYTES + captured(data, at + 8)[0]
        if following > len(data):
            break
        starts.append(at)
        at = following
    return starts, at


def frame_columns(data: bytes, starts: np.ndarray, order: str, link: int) -> dict[str, pa.Array]:
    """ts, length, protocol, dst_port and tcp_flags of the records at ``starts``, all read at once."""
    flat = np.frombuffer(data, np.uint8)
    headers = flat[starts[:, None] + np.arange(RECORD_HEADER_BYTES)].view(order + "u4").astype(np.int64)
    length, frame = headers[:, 2], starts + RECORD_HEADER_BYTES

    def byte(at: np.ndarray) -> np.ndarray:
        """The frame's byte at this position, 0 where the frame is shorter."""
        return np.where(at < length, flat[np.minimum(frame + at, len(flat) - 1)], 0).astype(np.int64)

    def pair(at: np.ndarray) -> np.ndarray:
        return byte(at) << 8 | byte(at + 1)

    packet, is_ip = np.zeros_like(length), np.ones(len(length), bool)
    if link == LINKTYPE_ETHERNET:
        tagged = (pair(packet + 12) == ETHERTYPE_VLAN) & (length >= 18)
        packet = np.where(tagged, 18, 14)
        is_ip = pair(packet - 2) == ETHERTYPE_IPV4
    is_ip &= (length >= packet + 20) & (byte(packet) >> 4 == 4)
    protocol = byte(packet + 9)
    segment = packet + (byte(packet) & 0x0F) * 4
    is_tcp = is_ip & (protocol == IPPROTO_TCP)
    has_port = (is_tcp | is_ip & (protocol == IPPROTO_UDP)) & (length >= segment + 4)
    small = pa.int32()
    return {
        "ts": pa.array(headers[:, 0] * 1_000_000 + headers[:, 1]).cast(pa.timestamp("us", tz="UTC")),
        "length": pa.array(length, small),
        "protocol": pa.array(protocol, small, mask=~is_ip),
        "dst_port": pa.array(pair(segment + 2), small, mask=~has_port),
        "tcp_flags": pa.array(byte(segment + 13), small, mask=~(is_tcp & (length >= segment + 14))),
    }


def decode_pcap(content: bytes) -> tuple[list[tuple], str | None]:
    """(frame_no, ts_micros, length, protocol, dst_port, tcp_flags) of all frames of one small capture file, or
    a reason the file is rejected. A cut-off final record is dropped."""
    order, link, reason = pcap_layout(content)
    starts = [] if reason else record_starts(content, order, GLOBAL_HEADER_BYTES, len(content))[0]
    if not starts:
        return [], reason
    columns = frame_columns(content, np.array(starts), order, link)
    columns["ts"] = columns["ts"].cast(pa.int64())
    return list(zip(range(1, len(starts) + 1), *(c.to_pylist() for c in columns.values()), strict=True)), None


def frame_batches(path: str, data: bytes, starts: list[int], order: str, link: int, first_no: int) -> Iterator[pa.RecordBatch]:
    """Decoded records as rows of ``DECODED_SCHEMA``, at most ``BATCH_FRAMES`` at a time."""
    for at in range(0, len(starts), BATCH_FRAMES):
        part = np.array(starts[at : at + BATCH_FRAMES])
        columns = {
            "path": pa.array([path]).take(pa.array(np.zeros(len(part), np.int64))),
            "frame_no": pa.array(np.arange(len(part)) + first_no + at),
            **frame_columns(data, part, order, link),
            "reject_reason": pa.nulls(len(part), pa.string()),
        }
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def rejection_batch(path: str, reason: str) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.timestamp("us", tz="UTC"), *[pa.int32()] * 4]
    columns = [pa.array([path]), *(pa.nulls(1, kind) for kind in kinds), pa.array([reason])]
    return pa.RecordBatch.from_arrays(columns, [*FRAME_COLUMNS, "reject_reason"])


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode file by file."""
    for batch in batches:
        for path, stored in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            content = stored.as_py() or b""
            order, link, reason = pcap_layout(content)
            if reason is not None:
                yield rejection_batch(path, reason)
                continue
            starts, _ = record_starts(content, order, GLOBAL_HEADER_BYTES, len(content))
            yield from frame_batches(path, content, starts, order, link, 1)


def decode_captures(files: DataFrame) -> DataFrame:
    """Frames and rejections of every file: frame rows have a null ``reject_reason``;
    a rejected file gives one row with only ``path`` and ``reject_reason`` set."""
    return files.select("path", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


def frames_of(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reject_reason").isNull() & F.col("frame_no").isNotNull()).select(*FRAME_COLUMNS)


def rejections_of(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reject_reason").isNotNull()).select("path", F.col("reject_reason").alias("reason"))


def read_capture_dir(spark: SparkSession, path: str, pattern: str = "*.pcap") -> DataFrame:
    """A directory of capture files in ``binaryFile`` layout (recursively)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(path)
