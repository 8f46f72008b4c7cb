"""Best-fit packing: whole documents, exact subset sums, and places without gaps."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowscope.llm import best_fit

TOKENS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=9), st.integers(0, 30))
def test_choice_is_the_fullest(lengths, space):
    counts = {n: lengths.count(n) for n in sorted(set(lengths), reverse=True)}
    chosen = best_fit.fullest_choice(counts, space)
    assert all(0 < used <= counts[n] for n, used in chosen)
    totals = {sum(c) for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k)}
    assert sum(n * used for n, used in chosen) == max(t for t in totals if t <= space)


def test_plan_gives_every_piece_a_place_and_fills_sequences():
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(4, 1.2, 30_000).astype(int) + 1, 512)
    counts = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True), strict=True)}
    plan = best_fit.plan_sequences(counts, 512)
    used = defaultdict(list)
    for row, (length, first, sequence, offset) in enumerate(plan.tolist()):
        following = plan[row + 1, 1] if row + 1 < len(plan) and plan[row + 1, 0] == length else counts[length]
        for number in range(following - first):
            used[sequence + number].append((offset, length))
    assert sum(len(v) for v in used.values()) == len(lengths)
    for pieces in used.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(pieces))]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 512
    assert len(used) == -(-int(lengths.sum()) // 512)


def test_documents_stay_whole_and_keep_their_ids(spark):
    # Made up: null and empty texts, repeated and null ids, a long text, and an extra column with a clashing name.
    rows = [(None, "no id", 1), (1, None, 1), (2, "", 1), (3, "a few words", 1), (3, "a few words", 1), (4, "long text " * 90, 1)]
    rows += [(i, "word " * (i % 37), 1) for i in range(5, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int").repartition(3)
    got = best_fit.pack_whole_documents(docs, TOKENS, end_id=0, capacity=64).collect()
    tokenizer = Tokenizer.from_file(TOKENS)
    want = []
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start : start + 64]
            want.append((doc_id, piece, start, len(part), zlib.crc32(part)))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in got)
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for pieces in held.values():
        assert [at for at, _ in sorted(pieces)] == [0, *itertools.accumulate(n for _, n in sorted(pieces))][:-1]
    assert len(held) == -(-sum(r.length for r in got) // 64)
    assert best_fit.pack_whole_documents(docs.limit(0), TOKENS, end_id=0).count() == 0
