"""Examples read back give the conversations they were made from."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from jobpulse.llm import chat_format

PIECES = ["<|", "<|end|>", "<|message|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "\\", "<", "[", "|", "s>", "é", "😀", "\n", " a", "$1"]


def test_escaping_hides_control_strings_and_is_undone(spark):
    rng = random.Random(4)
    texts = ["", *PIECES, *("".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(600))]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select("t", chat_format.escaped(F.col("t")).alias("e")).select("*", chat_format.unescaped(F.col("e")).alias("u")).collect()
    for r in got:
        assert r.u == r.t and not any(c in r.e for c in chat_format.CONTROLS), r


def test_every_reply_is_the_target_of_one_example(spark):
    rng = random.Random(9)
    rows = [(conv, turn, rng.choice(["user", "assistant", "assistant", "system", "<|end|>"]), "".join(rng.choices(PIECES, k=4)))
            for conv in range(12) for turn in range(rng.randrange(1, 9))]
    rows += [(50, None, None, None), (50, 1, "assistant", None), (None, 1, "assistant", "x"), (60, 1, "user", "no reply"),
             (70, 1, "assistant", "again"), (70, 1, "assistant", "again"), (80, 1, "assistant", "long " * 200_000)]
    turns = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, example int")
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((-1 if turn is None else turn, role or "", text or ""))
    made = chat_format.examples(turns)
    read = made.select("conv_id", "example", "whole", chat_format.read_turns(F.col("text")).alias("turns"), chat_format.read_reply(made).alias("reply"))
    got = defaultdict(list)
    for r in read.orderBy("example").collect():
        got[r.conv_id].append((r.example, r.whole, [tuple(t) for t in r.turns], r.reply))
    want = {}
    for conv, talk in talks.items():
        said = [t[1:] for t in sorted(talk)]
        want[conv] = [(k, k == len(said), said[:k], t[1] if t[0] == "assistant" else None)
                      for k, t in enumerate(said, 1) if t[0] == "assistant" or k == len(said)]
    assert got == want
    report = {r.conv_id: r for r in chat_format.format_report(turns).collect()}
    assert (report[60].n_turns, report[60].loss_chars, report[70].loss_chars, report[80].loss_chars) == (1, 0, 10, 1_000_000)
    assert chat_format.format_report(turns.limit(0)).count() == 0
