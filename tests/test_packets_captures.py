"""Packets to flows and capture-file decoding on made-up frames and files."""

from __future__ import annotations

import datetime as dt
import random
import struct
from pathlib import Path

import pytest

from flowscope.operators import packets as pk
from flowscope.sources import captures as cap
from flowscope.sources.capture_ranges import decode_capture_files

T0 = dt.datetime(2026, 11, 2, 0, 0, 0)


def frames(spark, rows):
    return spark.createDataFrame(
        rows, "capture_file string, frame_no bigint, ts timestamp, length int, protocol int, dst_port int, tcp_flags int"
    )


def test_flow_features_three_packets(spark):
    rows = [
        ("f", 1, T0, 60, 6, 443, 2),
        ("f", 2, T0 + dt.timedelta(microseconds=1000), 100, 6, 443, 16),
        ("f", 3, T0 + dt.timedelta(microseconds=4000), 140, 6, 443, 17),
    ]
    r = pk.flow_features(frames(spark, rows)).collect()[0]
    assert r.Flow_Duration == 4000.0
    assert r.Packet_Length_Std == pytest.approx(32.659863, abs=1e-6)
    assert r.Flow_IAT_Mean == 2000.0 and r.Flow_IAT_Std == 1000.0
    assert r.Flow_Bytes_s == pytest.approx(74812.967581, abs=1e-5)
    assert (r.SYN_Flag_Count, r.ACK_Flag_Count, r.FIN_Flag_Count) == (1.0, 2.0, 1.0)
    assert r.Destination_Port == 443.0 and r.Fwd_Header_Length == 96.0


def test_flow_features_single_packet_variants(spark):
    df = frames(spark, [("f", 1, T0, 60, None, None, None)])
    live = pk.flow_features(df, single_packet_us=pk.LIVE_SINGLE_PACKET_US).collect()[0]
    filed = pk.flow_features(df).collect()[0]
    assert live.Flow_Bytes_s == pytest.approx(545454.545455, abs=1e-5)
    assert filed.Flow_Bytes_s == pytest.approx(6000000.0)
    assert (filed.Destination_Port, filed.Protocol) == (80.0, 6.0)


def test_packet_gaps_capture_order_and_repeats(spark):
    rows = [
        ("f", 1, T0, 60, 6, 1, 2),
        ("f", 2, T0 + dt.timedelta(seconds=2), 60, 6, 1, 2),
        ("f", 2, T0 + dt.timedelta(seconds=2), 60, 6, 1, 2),
        ("f", 3, T0 + dt.timedelta(seconds=1), 60, 6, 1, 2),
        ("g", 1, T0, 60, 6, 1, 2),
    ]
    got = sorted((r.capture_file, r.frame_no, r.gap_us) for r in pk.packet_gaps(frames(spark, rows)).collect())
    assert got[0] == ("f", 1, None)
    assert sorted(g for f, n, g in got if f == "f" and n == 2) == [0, 2_000_000]
    assert ("f", 3, -1_000_000) in got and ("g", 1, None) in got


def pcap(order: str, link: int, records: list[tuple[int, int, bytes]], cut: int = 0) -> bytes:
    magic = b"\xd4\xc3\xb2\xa1" if order == "<" else b"\xa1\xb2\xc3\xd4"
    out = magic + struct.pack(order + "HHiIII", 2, 4, 0, 0, 65535, link)
    for sec, usec, data in records:
        out += struct.pack(order + "IIII", sec, usec, len(data), len(data)) + data
    return out[: len(out) - cut] if cut else out


def ipv4(proto: int, l4: bytes) -> bytes:
    return bytes([0x45, 0]) + (20 + len(l4)).to_bytes(2, "big") + b"\x00" * 5 + bytes([proto]) + b"\x00" * 10 + l4


def tcp(dport: int, flags: int) -> bytes:
    return (1234).to_bytes(2, "big") + dport.to_bytes(2, "big") + b"\x00" * 9 + bytes([flags]) + b"\x00" * 6


def udp(dport: int) -> bytes:
    return (53).to_bytes(2, "big") + dport.to_bytes(2, "big") + b"\x00\x08\x00\x00"


def eth(payload: bytes, ethertype: int = 0x0800) -> bytes:
    return b"\x00" * 12 + ethertype.to_bytes(2, "big") + payload


def test_decode_pcap_both_byte_orders_and_links():
    recs = [(100, 5, eth(ipv4(6, tcp(443, 0x12)))), (100, 9, eth(ipv4(17, udp(53)))), (101, 0, eth(b"\x00" * 30, 0x86DD))]
    for order in "<>":
        frames_, reason = cap.decode_pcap(pcap(order, 1, recs))
        assert reason is None
        assert [f[0] for f in frames_] == [1, 2, 3]
        assert frames_[0][1:] == (100_000_005, len(recs[0][2]), 6, 443, 0x12)
        assert frames_[1][3:] == (17, 53, None)
        assert frames_[2][3:] == (None, None, None)
    raw, reason = cap.decode_pcap(pcap("<", 101, [(1, 2, ipv4(1, b"\x08\x00\x00\x00"))]))
    assert reason is None and raw[0][3:] == (1, None, None)


def test_decode_pcap_cut_header_only_and_rejects():
    recs = [(1, 0, eth(ipv4(6, tcp(80, 2)))), (2, 0, eth(ipv4(6, tcp(80, 16))))]
    frames_, reason = cap.decode_pcap(pcap("<", 1, recs, cut=5))
    assert reason is None and len(frames_) == 1
    assert cap.decode_pcap(pcap("<", 1, [])) == ([], None)
    assert cap.decode_pcap(b"\x0a\x0d\x0d\x0a" + b"\x00" * 40)[1] is not None
    assert "link type" in cap.decode_pcap(pcap("<", 113, recs))[1]


def test_decode_captures_on_spark(spark):
    good = pcap("<", 1, [(1, 0, eth(ipv4(6, tcp(80, 2)))), (1, 10, eth(ipv4(6, tcp(80, 16))))])
    files = spark.createDataFrame(
        [("/c/a.pcap", T0, len(good), bytearray(good)), ("/c/b.pcapng", T0, 44, bytearray(b"\x0a\x0d\x0d\x0a" + b"\x00" * 40))],
        "path string, modification_time timestamp, length bigint, content binary",
    ).repartition(2)
    decoded = cap.decode_captures(files).cache()
    assert sorted((r.path, r.frame_no, r.tcp_flags) for r in cap.frames_of(decoded).collect()) == [
        ("/c/a.pcap", 1, 2),
        ("/c/a.pcap", 2, 16),
    ]
    assert [r.path for r in cap.rejections_of(decoded).collect()] == ["/c/b.pcapng"]


def test_previous_value_equals_lag_across_ranges(spark):
    """Ranges of 3 frame numbers, gaps in the numbering, copies, a null and a hot capture."""
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from flowscope.functions.ranking import previous_value

    rnd = random.Random(5)
    rows = []
    for cap_no, frames in [("hot", 200), ("small", 4), ("one", 1)]:
        seqs = sorted(rnd.sample(range(1, frames * 3 + 2), frames))
        for s in seqs:
            rows.append((cap_no, s, float(rnd.randint(0, 1000))))
    rows.append(("hot", rows[10][1], rows[10][2]))  # a repeated frame
    rows.append(("small", 999, None))
    df = spark.createDataFrame(rows, "cap string, seq long, v double")
    got = previous_value(df, ["cap"], "seq", F.col("v"), "prev", span=3)
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("cap").orderBy("seq")))
    def key(r):
        return (r.cap, r.seq, r.v is None, r.v or 0.0, r.prev is None, r.prev or 0.0)

    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


@pytest.mark.parametrize("range_bytes", [700, 5_000, 1 << 26])
def test_ranges_of_any_size_give_the_same_frames(spark, scratch, range_bytes):
    """Made-up captures: both byte orders, frames full of bytes that look like record headers, a frame longer than
    many ranges, a cut-off record, a header alone, another format and an empty file."""
    rnd = random.Random(9)
    lookalike = struct.pack("<IIII", 5, 7, 16, 16)
    records = [(i, i % 999, eth(ipv4(6, tcp(443, i % 64)) + lookalike * rnd.randint(0, 6))) for i in range(300)]
    records.insert(150, (150, 1, eth(ipv4(17, udp(53)) + lookalike * 400)))
    contents = {
        "little.pcap": pcap("<", 1, records), "big.pcap": pcap(">", 1, records[100:], cut=3), "header.pcap": pcap("<", 101, []),
        "other.pcap": b"\x0a\x0d\x0d\x0a" + b"\x00" * 900, "empty.pcap": b"", "one.pcap": pcap("<", 101, [(1, 2, ipv4(1, b"1234"))]),
    }
    for name, content in contents.items():
        (Path(scratch) / name).write_bytes(content)
    decoded = decode_capture_files(spark, scratch, range_bytes=range_bytes).collect()
    for name, content in contents.items():
        own = sorted((r for r in decoded if r.path.endswith("/" + name)), key=lambda r: r.frame_no or 0)
        frames_, reason = cap.decode_pcap(content) if content else ([], None)
        assert [r.reject_reason for r in own if r.reject_reason] == ([reason] if reason else [])
        assert [(r.frame_no, r.length, r.protocol, r.dst_port, r.tcp_flags) for r in own if r.frame_no] == [(f[0], *f[2:]) for f in frames_], name


def test_small_captures_share_tasks(spark, scratch):
    """Made-up captures of one frame each."""
    for i in range(60):
        (Path(scratch) / f"{i}.pcap").write_bytes(pcap("<", 101, [(i, 0, ipv4(1, b"1234"))]))
    decoded = decode_capture_files(spark, scratch)
    assert decoded.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert decoded.count() == 60
