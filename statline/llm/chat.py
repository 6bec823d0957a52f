"""Format conversations as training windows of bounded length, in DataFrame functions only.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>``.  Texts can hold such control strings themselves: a backslash
is put into every ``<|`` of a text, and one more where there are some
already, so that formatted text can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def estimated_tokens(text: Column) -> Column:
    """About four characters make a token."""
    return F.ceil(F.length(text) / 4)


def format_windows(conversations: DataFrame, max_tokens: int = 2048, history_tokens: int = 512, count_tokens=estimated_tokens) -> DataFrame:
    """Cut each conversation (rows conv_id, turn, role, text) into windows of whole turns.

    Every turn is new in one window.  A window starts with the system turn, if
    the conversation opens with one, then repeats the last turns before its
    new ones, up to ``history_tokens``, and then holds as many new turns as
    ``max_tokens`` leaves room for; a turn that is too long for any window
    still stays whole, in one of its own.

    Returns conv_id, number (of the window, from 0), text, n_repeated (turns
    at its start that other windows have as new) and targets, the places
    (start from 0, length) in ``text`` to learn from: new assistant texts.

    Turns are ordered by turn, then by role and text.  A null role or text is
    empty; rows with a null conv_id make one conversation.
    """
    order = ("turn", "role", "text")
    by_turn = Window.partitionBy("conv_id").orderBy(*order)
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit(START), F.replace(escape("role"), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    turns = turns.select("conv_id", F.row_number().over(by_turn).alias("at"), "role", head.alias("head"), escape("text").alias("body"),
                         (count_tokens(F.col("text")) + 4).cast("long").alias("tokens"), *order[:1], "text")
    turns = turns.withColumn("total", F.sum("tokens").over(Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "total", "tokens", "role", "head", "body"))).alias("turns"))
    whole = whole.withColumn("system", F.when(F.col("turns")[0]["role"] == "system", F.col("turns")[0]["tokens"]).otherwise(F.lit(0).cast("long")))
    room = F.greatest(F.lit(max_tokens - history_tokens) - F.col("system"), F.lit(1))

    # A window ends where the running total since its start would pass the room.
    first = F.struct(F.array(F.lit(1)).alias("starts"), F.lit(0).cast("long").alias("before"))
    starts = F.aggregate("turns", first, lambda found, turn: F.when(
        (turn["total"] - found["before"] > room) & (turn["at"] > F.element_at(found["starts"], -1)),
        F.struct(F.concat(found["starts"], F.array(turn["at"])).alias("starts"), (turn["total"] - turn["tokens"]).alias("before"))).otherwise(found))["starts"]
    whole = whole.withColumn("starts", starts)

    def window(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get("starts", i + 1), F.size("turns") + 1)
        before = F.get("turns", start - 2)["total"]
        repeated = F.when(start == 1, F.slice("turns", 1, 0)).otherwise(F.filter(F.slice("turns", 1, start - 1), lambda turn: (
            (turn["at"] == 1) & (turn["role"] == "system")) | (before - turn["total"] + turn["tokens"] <= history_tokens)))
        return F.struct(i.alias("number"), F.size(repeated).alias("n_repeated"), F.concat(repeated, F.slice("turns", start, end - start)).alias("turns"), start.alias("start"))

    windows = whole.select("conv_id", F.explode(F.transform("starts", window)).alias("window")).select("conv_id", "window.*")
    nothing = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,length:int>>").alias("targets"))
    marked = F.aggregate("turns", nothing, lambda found, turn: F.struct(
        (found["length"] + F.length(turn["head"]) + F.length(turn["body"]) + len(END)).alias("length"),
        F.when((turn["role"] == "assistant") & (turn["at"] >= F.col("start")), F.concat(found["targets"], F.array(F.struct(
            (found["length"] + F.length(turn["head"])).alias("start"), F.length(turn["body"]).alias("length"))))).otherwise(found["targets"]).alias("targets")))
    return windows.select("conv_id", "number", F.array_join(F.transform("turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit(END))), "").alias("text"),
                          "n_repeated", marked["targets"].alias("targets"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: conv_id, turns (role, text) in order, and learned, the text of all targets."""
    parts = F.slice(F.split("text", r"<\|im_start\|>", -1), F.col("n_repeated") + 2, F.size(F.split("text", r"<\|im_start\|>", -1)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
                        unescape(F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))).alias("text"))

    learned = F.array_join(F.transform("targets", lambda t: unescape(F.substring("text", t["start"] + 1, t["length"]))), "")
    read = windows.select("conv_id", F.struct("number", F.transform(parts, turn).alias("turns"), learned.alias("learned")).alias("window"))
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("window")).alias("windows"))
    return whole.select("conv_id", F.flatten("windows.turns").alias("turns"), F.array_join("windows.learned", "").alias("learned"))


def summarize(windows: DataFrame) -> DataFrame:
    """One row for each conversation, read back from its windows: counts and digests of its turns and learned text."""
    lengths = windows.groupBy("conv_id").agg(F.sum(F.length("text")).alias("formatted_chars")).withColumnRenamed("conv_id", "of")
    text = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    digests = read_windows(windows).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"))
    return digests.join(lengths, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
