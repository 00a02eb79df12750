"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in expression over the whole text, so the rules run
inside the scan: no shuffle, no Python.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.common import WORD_GAP, bind, read_documents

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be but by for from has have in is it not of on or that the this to was were with "
    "als auch auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de des du en est et la le les par pas pour que qui sur un une "
    "al como con del el es la las lo los más no para por que se su una y").split()


class Rule(NamedTuple):
    """A document passes if `low` <= `ratio` <= `high`; None leaves a side open."""

    ratio: str
    low: float | None
    high: float | None


#: Lengths in words, the rest as shares: of words, or of lines holding a word.
RULES = (
    Rule("words", 20, None),
    Rule("characters_per_word", 3.0, 12.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_words", 0.05, None),
    Rule("repeated_lines", None, 0.5),
    Rule("repeated_words", None, 0.3),
)


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window whose hash occurs at least twice.

    The windows are sorted by hash; neighbours with equal hashes give the
    repeated positions, and each position covers the words up to the next one,
    at most a window.
    """
    def repeated_positions(windows: Column) -> Column:
        last = F.size(windows) - 1
        same = lambda x, j: (x["h"] == windows[j]["h"])
        twice = F.filter(windows, lambda x, i: F.when((i > 0) & same(x, F.greatest(i - 1, F.lit(0))), True)
                         .otherwise((i < last) & same(x, F.least(i + 1, last))))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(positions: Column) -> Column:
        steps = F.zip_with(positions, F.slice(positions, 2, F.greatest(F.size(positions), F.lit(1))),
                           lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)).cast("long"))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    keyed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")) \
        .otherwise(bind(bind(F.sort_array(keyed), repeated_positions), covered))


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each run of eight words."""
    none = F.array().cast("array<bigint>")
    hashed = lambda ws: F.transform(
        F.sequence(F.lit(0), F.size(ws) - WINDOW), lambda i: F.xxhash64(*[ws[i + k] for k in range(WINDOW)]))
    return F.when(F.size(words) < WINDOW, none).otherwise(
        bind(F.transform(words, lambda w: F.xxhash64(w)), hashed))


def measures(text: Column) -> Column:
    """The counts that the rules are made of, as one struct; null reads as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counted(words: Column, lines: Column, windows: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(windows),
            "n_stop_words": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))),
        }
        return F.struct(*[c.cast("long").alias(n) for n, c in counts.items()])

    return bind(F.array_remove(F.split(text, WORD_GAP), ""), lambda words: bind(lines, lambda ls: bind(
        _window_hashes(words), lambda windows: counted(words, ls, windows))))


def verdict(m: Column, rules=RULES) -> Column:
    """True if the counts in the struct `m` pass every rule of the table."""
    words = F.greatest(m["n_words"], F.lit(1))
    ratio = {
        "words": m["n_words"],
        "characters_per_word": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "stop_words": m["n_stop_words"] / words,
        "repeated_lines": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "repeated_words": m["n_repeat_words"] / words,
    }
    passed = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            passed = passed & (ratio[rule.ratio] >= rule.low)
        if rule.high is not None:
            passed = passed & (ratio[rule.ratio] <= rule.high)
    return passed


def passing(docs: DataFrame, text_col: str = "text", rules=RULES) -> DataFrame:
    """The rows of `docs` whose text passes the rules, with their own columns.

    A null text counts as empty and fails the length rule. Repeated rows are
    judged alike; an empty table stays empty.
    """
    return docs.where(bind(measures(F.col(text_col)), lambda m: verdict(m, rules)))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counts and the verdict for every document.

    `base_failed` marks texts under 20 words and those of which more than 30 %
    of the words lie in repeated eight-word runs; `kept` adds the other rules.
    """
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    m = F.col("m")
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return docs.withColumn("m", measures(F.col("text"))).select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
        (~failed & verdict(m)).alias("kept"))
