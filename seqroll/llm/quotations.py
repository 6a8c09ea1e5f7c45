"""Turn messages that quote each other into reply-ordered conversations without quotes.

Only built-in functions run here.  A quoted line belongs to the latest earlier
message of the conversation that wrote it itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqroll.llm.staging import stored

_QUOTE = r"^[ \t]*((?:>[ \t]?)+)"
# The line a mail program puts above a quotation.
_ATTRIBUTION = r"(?m)^On .+ wrote:[ \t\r]*\n(?=[ \t]*>)"
_QUOTED_LINE = r"(?m)^[ \t]*>.*(?:\n|\z)"


def _lines(text: Column) -> Column:
    """Each line with its quote level and its text without quote marks."""
    return F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _QUOTE, 1), "[^>]", "")).alias("level"),
        F.regexp_replace(line, _QUOTE, "").alias("text")))


def _passage(text: Column) -> Column:
    """The hash of a line, whatever its blanks and letter case."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))))


def _blocks(said: Column) -> Column:
    """All that a message wrote itself, and all that it quotes at the lowest level, each as one passage."""
    lowest = F.array_min(F.filter(said["level"], lambda level: level > 0))
    blocks = F.array(*[F.struct(level.alias("level"), F.lit(False).alias("part"), F.xxhash64(
        F.filter(said, lambda line: line["level"] == level)["passage"]).alias("passage")) for level in (F.lit(0), lowest)])
    return F.filter(blocks, lambda block: block["level"].isNotNull())


def link_quotations(messages: DataFrame) -> DataFrame:
    """conv_id, turn, role, text (without quotes) and parent for each (conv_id, turn, role, text) row.

    parent is the turn that the message answers: of the earlier messages whose own
    lines it quotes, the latest one quoted at the lowest level.  If all that it quotes
    there is the whole of an earlier message, it answers the latest such message, even
    where a later one repeats a line of it.  parent is null for a message that quotes
    none, which keeps its text as it is, and for one without a turn.  A null text has no
    lines, stays null, and is never quoted.  Rows that repeat a turn share the parent.
    """
    lines = messages.select("conv_id", "turn", "role", "text", F.coalesce(
        _lines(F.regexp_replace("text", _ATTRIBUTION, "")), F.array()).alias("lines"))
    # Of the quoted lines only hashes are kept: quotations repeat most of what was written before.
    said = F.transform(F.filter("lines", lambda line: F.trim(line["text"]) != ""),
                       lambda line: F.struct(line["level"].alias("level"), F.lit(True).alias("part"),
                                             _passage(line["text"]).alias("passage")))
    hashed = lines.select("conv_id", "turn", "role", "text", said.alias("said"))
    split = stored(hashed.withColumn("said", F.array_distinct(F.concat("said", _blocks(F.col("said"))))), "message-lines")
    passages = (split.where(F.col("conv_id").isNotNull() & F.col("turn").isNotNull())
                .select("conv_id", "turn", F.inline("said")))
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    author = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)
    quoted = passages.withColumn("author", author).where("level > 0 and author is not null")
    best = F.min(F.struct("level", "part", (-F.col("author")).alias("back")))
    parents = stored(quoted.groupBy("conv_id", "turn").agg(best.alias("best"))
                     .select(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn"), (-F.col("best.back")).alias("parent")),
                     "message-parents")
    own = F.regexp_replace(F.regexp_replace("text", _ATTRIBUTION, ""), _QUOTED_LINE, "")
    text = F.when(F.col("parent").isNull(), F.col("text")).otherwise(F.trim(F.regexp_replace(own, r"\A\n+|\n+\z", "")))
    return (split.join(parents, (F.col("conv_id") == F.col("_conv")) & (F.col("turn") == F.col("_turn")), "left")
            .select("conv_id", "turn", "role", text.alias("text"), "parent"))


def build_conversations(messages: DataFrame) -> DataFrame:
    """Add `thread` (the turn that started it) and `depth` (replies since then) and put messages in reply order.

    Each row is a message; a thread reads in order of depth and turn, so an answer
    follows what it answers.  Threads are found by doubling the step towards the first
    message, so a chain of a million replies takes twenty rounds.
    """
    linked = link_quotations(messages)
    placed = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    replies = linked.where(placed & F.col("parent").isNotNull()).groupBy("conv_id", "turn").agg(F.max("parent").alias("up"))
    replies = stored(replies, "replies")
    answers = replies.select("conv_id", F.col("turn").alias("up"), F.lit(True).alias("_answers"))
    # A step leads from a message `depth` replies back to `up`; it is done when `up` answers nothing.
    steps = stored(replies.join(answers, ["conv_id", "up"], "left").select(
        "conv_id", "turn", "up", F.lit(1).cast("long").alias("depth"), F.col("_answers").isNull().alias("done")), "reply-steps")
    done, short = steps.where("done"), steps.where("not done")
    while not short.isEmpty():
        ahead = done.union(short).select("conv_id", F.col("turn").alias("up"), F.col("up").alias("further"),
                                         F.col("depth").alias("more"), F.col("done").alias("_done"))
        steps = stored(short.join(ahead, ["conv_id", "up"]).select(
            "conv_id", "turn", F.col("further").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("_done").alias("done")), "reply-steps")
        done, short = done.union(steps.where("done")), steps.where("not done")
    starts = done.select(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn"), "up", F.col("depth").alias("_depth"))
    return (linked.join(starts, (F.col("conv_id") == F.col("_conv")) & (F.col("turn") == F.col("_turn")), "left")
            .select("conv_id", F.when(placed, F.coalesce("up", "turn")).alias("thread"),
                    F.when(placed, F.coalesce("_depth", F.lit(0))).alias("depth"), "turn", "parent", "role", "text")
            .orderBy("conv_id", "thread", "depth", "turn"))
