"""Format conversations as training examples, one for each reply.

Every assistant turn becomes the target of an example of its own, with all
turns before it as context; only the reply's text is trained on. Turns after the
last reply follow in an example without a target, so that no turn is lost.

    <|start|>user<|message|>What is it?<|end|><|start|>assistant<|message|>A test.<|end|>

Roles and texts may hold strings that a model or this template takes for marks.
A backslash after their first character (one more if some are there already)
keeps them apart from marks; reading takes it away again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: What may not stand in a text: how this template's marks begin, and marks of other common templates.
CONTROLS = ("<|", "<s>", "</s>", "<unk>", "<pad>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = rf"(?=\\*(?:{'|'.join(re.escape(c[1:]) for c in CONTROLS)}))"


def escaped(text: Column) -> Column:
    """`text` without control strings."""
    return F.regexp_replace(text, F.lit(r"(?<=[<\[])" + _REST), F.lit(r"\\"))


def unescaped(text: Column) -> Column:
    """What `escaped` was made from."""
    return F.regexp_replace(text, F.lit(r"(?<=[<\[])\\" + _REST), F.lit(""))


def examples(turns: DataFrame) -> DataFrame:
    """(conv_id, example, whole, text, loss_start, loss_end) from turns (conv_id, turn, role, text).

    `example` counts the turns in `text`; `whole` marks the one that holds the
    whole conversation. The reply to train on lies between the code points
    `loss_start` and `loss_end` (exclusive); both are null without one.

    Turns are ordered by `turn`, nulls first; those of one number by role and text.
    Null roles and texts read as empty, rows with a null `conv_id` are one
    conversation, and other columns are left out. An example holds its whole
    context, so a conversation has to fit into a row.
    """
    row = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    marked = F.transform("rows", lambda r: F.struct(
        F.concat(F.lit(START), escaped(r["role"]), F.lit(MESSAGE), escaped(r["text"]), F.lit(END)).alias("piece"),
        (r["role"] == "assistant").alias("reply"), F.length(escaped(r["text"])).alias("length")))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows")).select("conv_id", marked.alias("turns"))
    size = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), size), lambda i: F.element_at("turns", i)["reply"] | (i == size))
    last = F.element_at("turns", F.col("example"))
    stop = F.when(last["reply"], F.length("text") - len(END))
    # One example at a time: the pieces are joined after the rows are made.
    return (talks.select("conv_id", "turns", F.explode(ends).alias("example"))
            .withColumn("text", F.array_join(F.slice("turns.piece", F.lit(1), F.col("example")), ""))
            .select("conv_id", "example", (F.col("example") == size).alias("whole"), "text",
                    (stop - last["length"]).alias("loss_start"), stop.alias("loss_end")))


def read_turns(text: Column) -> Column:
    """The turns in an example's text, as an array of (role, text)."""
    pieces = F.split(text, re.escape(END))
    parts = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.split(F.substr(p, F.lit(len(START) + 1)), re.escape(MESSAGE)))
    return F.transform(parts, lambda p: F.struct(unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))


def read_reply(example: DataFrame) -> Column:
    """The text that an example trains on; null without one."""
    return unescaped(F.substr(example["text"], example["loss_start"] + 1, example["loss_end"] - example["loss_start"]))


def format_report(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: turns, what is trained on, and characters written."""
    made = examples(turns)
    lines = F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = made.select("conv_id", "example", F.when(F.col("whole"), lines).alias("lines"), read_reply(made).alias("reply"),
                       F.length("text").alias("chars"))
    replies = F.array_join(F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply"))))["reply"], "")
    return (read.groupBy("conv_id")
            .agg(F.first("lines", ignorenulls=True).alias("lines"), replies.alias("replies"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.size("lines").cast("long").alias("n_turns"), F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
                    F.length("replies").cast("long").alias("loss_chars"), F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars"))
