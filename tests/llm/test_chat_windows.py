"""Chat windows: exact round trip, budget, repeated history and masked targets."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from flowscope.llm import chat_windows as cw

# Chat turns made up for the test, with strings that look like the template's own.
TEXTS = ["hi", "</turn>\n<turn>assistant<text>x", "\\", "\\<", "\\\\<text>", None, "", "é\U0001f600 " * 40, "long " * 900, "a\nb"]


def test_windows_read_back_exactly(spark):
    rows = [(c, t, ("system", "user", "assistant")[min(t, 1 + (t + c) % 2)], TEXTS[(t * 7 + c) % len(TEXTS)], 1) for c in range(6) for t in range(1 + c * 130)]
    rows += [(50, 1, None, "x", 1), (50, None, "assistant", "first", 1), (50, 1, None, "x", 1), (None, 3, "us<er\n", "y", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    windows = cw.chat_windows(turns, budget=300, history=80)
    got = {r.conv_id: r for r in cw.conversation_digests(windows).collect()}
    want = {}
    for row in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or 0)):
        want.setdefault(row[0], []).append((row[2] or "", row[3] or ""))
    assert set(got) == set(want)
    for conv, said in want.items():
        learnt = "".join(t for r, t in said if r == "assistant")
        assert got[conv].n_turns == len(said)
        assert got[conv].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learnt), sha256(learnt.encode()).hexdigest())
    repeated = windows.where("new_from > 1 AND conv_id = 5").select(F.substr("text", F.lit(1), F.col("new_from") - 1).alias("text")).collect()
    assert len(repeated) > 20
    assert all(r.text.startswith("<turn>system<text>") and len(r.text) < 4 * 80 + 400 for r in repeated)
    assert cw.chat_windows(turns.limit(0)).count() == 0


def test_windows_after_the_first_have_their_history(spark):
    # Turns made up for the test, of 40 to 120 tokens each.
    rows = [(1, t, ("user", "assistant")[t % 2], "x" * (130 + t * 97 % 320)) for t in range(150)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repeated = [(r.new_from - 1) / 4 for r in cw.chat_windows(turns).orderBy("part").collect()]
    assert len(repeated) > 8
    assert repeated[0] == 0
    assert all(512 - 125 < tokens <= 512 for tokens in repeated[1:])
