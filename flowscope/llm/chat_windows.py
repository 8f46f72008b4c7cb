"""Format conversations as training windows within a token budget, with DataFrame functions only.

A turn is written as ``<turn>role<text>text</turn>`` and a line break. Inside
roles and texts, ``<`` is written as ``\\l`` and a backslash as ``\\s``, so no text can pass for a marker, and
reading restores every turn exactly.

Prefix sums of the turns' tokens choose spans of whole turns. Each window repeats the conversation's
system turn and the turns just before its span, as far as the history budget reaches. Assistant texts are training
targets in the one window where they are new; where they are repeated, they are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.session import cut_lineage

OPEN, MIDDLE, CLOSE = "<turn>", "<text>", "</turn>\n"
TURN_BLOCK = 256
"""Turn numbers whose prefix sums are taken together, so that a long conversation is spread over tasks."""


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\s"), F.lit("\\"))


def placed_turns(turns: DataFrame) -> DataFrame:
    """Formatted turns with their tokens, a quarter of their characters, and the tokens before each."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(OPEN), escaped(role), F.lit(MIDDLE))
    written = turns.select(
        "conv_id", "turn", role.alias("role"), F.concat(head, escaped(text), F.lit(CLOSE)).alias("line"), F.length(head).alias("head")
    )
    written = written.withColumn("tokens", F.ceil(F.length("line") / 4)).withColumn("block", F.floor(F.col("turn") / TURN_BLOCK))
    upto = Window.partitionBy("conv_id").orderBy("block")
    totals = written.groupBy("conv_id", "block").agg(F.sum("tokens").alias("total"))
    bases = totals.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), (F.sum("total").over(upto) - F.col("total")).alias("base"))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "line").rowsBetween(Window.unboundedPreceding, -1)
    local = written.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("b"))
    return local.join(bases, same).select("conv_id", "role", "line", "head", "tokens", (F.col("base") + F.col("inside")).alias("start"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Training windows of ``turns`` (conv_id, turn, role, text): conv_id, part, text, new_from, targets.

    ``part`` orders a conversation's windows. A window's new and repeated turns hold up to ``budget`` tokens, or one longer
    turn with its history; the system turn comes on top. ``new_from`` is the first character of the new turns, and
    ``targets`` has start and length of each assistant text to learn, counted from 1. Null roles and texts are empty.
    Turns with equal numbers are ordered by role and text, null numbers come first, repeated rows are turns of
    their own, and rows without conv_id form one conversation. Other columns are ignored.
    """
    room = budget - history
    placed = placed_turns(turns)
    span = F.floor((F.col("start") + F.col("tokens") - 1) / room)
    # A turn that reaches in from the span before is a window of its own, so that none exceeds the room.
    placed = cut_lineage(placed.withColumn("part", span * 2 + F.when(F.col("start") < span * room, 0).otherwise(1)))
    # A part's turns start less than ``room`` tokens after its first one, so these are all parts that may repeat one of them.
    reached = Window.partitionBy("conv_id").orderBy("first").rangeBetween(1, room + history)
    heads = placed.groupBy("conv_id", "part").agg(F.min("start").alias("first"))
    heads = heads.select(
        F.col("conv_id").alias("c"), F.col("part").alias("p"), "first",
        F.collect_list(F.struct("part", "first")).over(reached).alias("later"),
    )
    is_system = (F.col("start") == 0) & (F.col("role") == "system")
    same = F.col("conv_id").eqNullSafe(F.col("c"))
    own = F.struct("part", F.lit(True).alias("new"))
    repeats = F.filter("later", lambda p: (F.col("start") >= p["first"] - history) & ~is_system)
    again = F.transform(repeats, lambda p: F.struct(p["part"].alias("part"), F.lit(False).alias("new")))
    lines = ("role", "line", "head", "start")
    spread = placed.join(heads, same & (F.col("part") == F.col("p"))).select(
        "conv_id", *lines, F.explode(F.concat(F.array(own), again)).alias("at")
    ).select("conv_id", "at.part", "at.new", *lines)
    system = placed.where(is_system).drop("part").join(heads.where("first > 0"), same)
    spread = spread.unionByName(system.select("conv_id", F.col("p").alias("part"), F.lit(False).alias("new"), *lines))
    gathered = spread.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("start", "new", "role", "line", "head"))).alias("turns"))

    def add(done: Column, turn: Column) -> Column:
        body = F.length(turn["line"]) - turn["head"] - len(CLOSE)
        target = F.struct((done["size"] + turn["head"] + 1).alias("start"), body.alias("length"))
        learnt = turn["new"] & (turn["role"] == "assistant")
        return F.struct(
            (done["size"] + F.length(turn["line"])).alias("size"),
            F.when(learnt, F.concat(done["targets"], F.array(target))).otherwise(done["targets"]).alias("targets"),
        )

    nothing = F.struct(F.lit(0).alias("size"), F.array().cast("array<struct<start:int,length:int>>").alias("targets"))
    repeated = F.filter("turns", lambda t: ~t["new"])
    return gathered.select(
        "conv_id",
        "part",
        F.array_join(F.transform("turns", lambda t: t["line"]), "").alias("text"),
        (F.length(F.array_join(F.transform(repeated, lambda t: t["line"]), "")) + 1).alias("new_from"),
        F.aggregate("turns", nothing, add, lambda done: done["targets"]).alias("targets"),
    )


def new_turns(text: Column, new_from: Column) -> Column:
    """The new turns of a window as an array of (role, text), read back from its text."""
    lines = F.split(F.substr(text, new_from), CLOSE)
    whole = F.slice(lines, F.lit(1), F.size(lines) - 1)

    def read(line: Column) -> Column:
        middle = F.instr(line, F.lit(MIDDLE))
        role = F.substr(line, F.lit(len(OPEN) + 1), middle - len(OPEN) - 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substr(line, middle + len(MIDDLE))).alias("text"))

    return F.transform(whole, read)


def target_text(text: Column, targets: Column) -> Column:
    """All text under the loss mask of a window, unescaped."""
    return F.array_join(F.transform(targets, lambda t: unescaped(F.substr(text, t["start"], t["length"]))), "")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read ``windows`` back and digest each conversation's turns and targets in order."""
    turns = new_turns(F.col("text"), F.col("new_from"))
    written = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = windows.select(
        "conv_id", "part", F.size(turns).alias("count"), written.alias("written"),
        target_text(F.col("text"), F.col("targets")).alias("learnt"), F.length("text").alias("chars"),
    )
    joined = read.groupBy("conv_id").agg(
        F.sum("count").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("part", "written", "learnt"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    written, learnt = (F.array_join(F.col(f"parts.{name}"), "") for name in ("written", "learnt"))
    return joined.select(
        "conv_id",
        "n_turns",
        F.sha2(written.cast("binary"), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
