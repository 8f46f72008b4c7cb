"""Token records, packing and byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import os
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowscope.llm import bpe_prefix, packing, queries, record_files
from flowscope.llm.checksums import masked_checksums

# Made up for the tests: white space of every kind, special-token strings, long runs, scripts.
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a \n b", "\n\nThe end.\n", "it's they'll 'tis ' s",
    "x<|endoftext|>y", "a <|endoftext|> b", "<|endoftext|>", "café naïve İstanbul ΣΣ",
    "你好 世界", "\U0001f600\U0001f600 ok", "tab\there\x0bvt\x0cff\rcr", "nb sp 　 wide",
    "12345 6,789.00 $$$", "aaaaaaaaaaaaaaaaa aaaa aaa", "thth thonthe Thoner!! ANRERE!!", "word " * 3000,
    "z" * 5000, "the cat", "the cat", "\x1cfs\x1f us",
]


def token_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)


def expected(name, end):
    tokenizer = Tokenizer.from_file(token_file(name))
    return {
        i * 3: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + end, "<u4") for i, t in enumerate(TEXTS)
    }


def test_records_hold_the_ids_in_document_order(spark, docs, scratch):
    index = record_files.write_token_records(docs, scratch, token_file("word_bpe_49k.json"), end_id=1, file_bytes=500)
    assert index.select("file").distinct().count() > 3
    got = record_files.read_token_records(index, scratch, "ids array<long>", lambda ids: (ids.tolist(),)).collect()
    want = expected("word_bpe_49k.json", [1])
    start = 0
    assert sorted(r.doc_id for r in got) == sorted(want)
    for row in sorted(got):
        assert row.ids == want[row.doc_id].tolist()
        assert row.start == start
        start += len(row.ids)


def plain_checksum(data):
    """Bit by bit."""
    value = 0xFFFFFFFF
    for byte in data:
        value ^= byte
        for _ in range(8):
            value = value >> 1 ^ (0x82F63B78 if value & 1 else 0)
    return value ^ 0xFFFFFFFF


def test_checksums_of_many_strings():
    assert plain_checksum(b"123456789") == 0xE3069283  # the published check value of CRC-32C
    strings = [b"123456789", b"", *(np.random.default_rng(n).bytes(n) for n in (1, 2, 3, 251, 252, 253, 508, 3000))]
    crcs = [plain_checksum(s) for s in strings]
    assert masked_checksums(strings).tolist() == [((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF for c in crcs]
    assert masked_checksums([]).tolist() == []


def test_damaged_records_are_refused():
    records = record_files.framed([b"payload", b"", b"another"])
    assert record_files.unframed(records) == [b"payload", b"", b"another"]
    for at in (0, 9, 14, len(records[0]) - 1):
        damaged = bytearray(records[0])
        damaged[at] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            record_files.unframed([records[1], bytes(damaged)])
    with pytest.raises(ValueError, match="cut off"):
        record_files.unframed([records[0][:5]])


def test_empty_table(spark, docs, scratch):
    none = docs.limit(0)
    index = record_files.write_token_records(none, scratch, token_file("word_bpe_49k.json"), end_id=1)
    assert record_files.read_token_records(index, scratch, "n long", lambda ids: (len(ids),)).count() == 0
    assert packing.pack_documents(none, token_file("byte_bpe_50k.json"), 0).count() == 0


def test_packed_pieces_cover_every_token_once(docs):
    pieces = packing.pack_documents(docs, token_file("byte_bpe_50k.json"), 0, sizes=(64, 32, 16)).collect()
    want = expected("byte_bpe_50k.json", [0])
    ends, offsets, short = dict.fromkeys(want, 0), {}, 0
    for p in sorted(pieces):
        assert p.start == ends[p.doc_id]
        assert p.ids_crc32 == zlib.crc32(want[p.doc_id][p.start : p.start + p.length])
        ends[p.doc_id] += p.length
        assert p.doc_tokens == len(want[p.doc_id])
    assert ends == {k: len(v) for k, v in want.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == offsets.get(p.sequence_id, (0, 0))[0]
        offsets[p.sequence_id] = (p.offset + p.length, p.context)
    short = sum(length < context for length, context in offsets.values())
    assert short <= 3
    assert all(length <= context for length, context in offsets.values())


def test_step_groups_are_even():
    windows = packing.pack_lengths(np.random.default_rng(1).integers(1, 5000, 400).tolist())
    groups = packing.step_groups(windows, 32)
    costs = [sum(n * n for _, _, n in pieces) for _, pieces in windows]
    for context in (1024,):
        members = [i for i, (c, _) in enumerate(windows) if c == context]
        totals = np.bincount(groups[members], [costs[i] for i in members])
        assert totals.max() < 1.25 * totals[totals > 0].min()


def test_prefix_encoding_equals_merging(docs):
    got = bpe_prefix.encode_and_decode(
        docs, token_file("byte_bpe_50k.json"), "ids array<long>, text string", lambda ids, text: (ids.tolist(), text)
    ).collect()
    want = expected("byte_bpe_50k.json", [])
    assert len(got) == len(TEXTS)
    for row in got:
        assert row.ids == want[row.doc_id].tolist(), repr(TEXTS[row.doc_id // 3])
        assert row.text == (TEXTS[row.doc_id // 3] or "")


def test_stored_documents_round_trip(spark, small_dir):
    tokenizer = Tokenizer.from_file(token_file("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = queries.encoding_round_trip(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = np.array(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(ids).hexdigest())
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
