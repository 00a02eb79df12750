"""What each filter of a corpus removes, alone and after others, in every order.

Filters that remove the same documents hide behind each other: what the second
one removes depends on which came first. Take the documents that a set of
filters (a coalition) removes together as the worth of the set. The potential of
that game (Hart and Mas-Colell, 1989) is 0 for no filter, and for others

    P(S) = (worth(S) + sum of P(S without i) over its filters i) / number of filters in S.

A filter's fair share of the removed documents, its Shapley value, is
P(all) - P(all without it). What it removes as the next step after the filters S
is worth(S with it) - worth(S).

One pass over the texts reduces the corpus to a count per part and set of failed
filters. Everything else is arithmetic on those few numbers.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.common import bind, read_documents, stored
from jobpulse.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"


def content_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too short, repetitive, upper case, symbols."""
    return {"A": F.regexp_count(text, F.lit(WORDS)) < 200,
            "B": bind(F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)), lambda w: 100 * F.size(F.array_distinct(w)) < 50 * F.size(w)),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
            "D": F.regexp_like(text, F.lit("[#$%&*|]"))}


def failed_filters(docs: DataFrame, filters=content_filters, copies: str = "E", id_col: str = "doc_id",
                   text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """(doc_id, part, failed) of every row; `failed` names the filters that it fails.

    `filters` makes named conditions from the text; the filter `copies` fails
    texts that a row with a smaller id holds too. Names are single letters. Null
    texts and parts read as empty; rows without an id never count as copies.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        F.concat(*[F.when(failed, name).otherwise("") for name, failed in filters(text).items()]).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("content")), "filtered")
    # Joined by id as well: many rows may have the same text.
    first = rows.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["doc_id", "content"], "left").select(
        "doc_id", "part", F.concat("failed", F.when(copy, copies).otherwise("")).alias("failed"))


def audit(failed: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What every filter does at its place in every order of `filters`, per part.

    `failed` is as `failed_filters` returns it; `labels` tells which documents are
    good (`quality` 1) or toxic (`toxic` 1). Columns: part, filter_order, step; then
    documents kept after the step, removed by it, redundant (failing its filter but
    removed before), failing only this filter, good and toxic ones lost, and the
    filter's Shapley value times the number of orders, which is a whole number.
    An empty table has no parts and gives no rows.
    """
    n, everything = len(filters), 2 ** len(filters) - 1
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    bits = sum((F.when(F.contains("failed", F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    cells = (failed.join(marks, "doc_id", "left").groupBy("part", bits.alias("bits"))
             .agg(F.count("*").alias("docs"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])
             .groupBy("part").agg(F.collect_list(F.struct("bits", "docs", "good", "toxic")).alias("cells")))

    def worth(count: str) -> Column:
        """How many documents each coalition of filters removes."""
        return F.transform(F.sequence(F.lit(0), F.lit(everything)), lambda s: F.aggregate(
            F.filter("cells", lambda c: c["bits"].bitwiseAND(s) != 0), F.lit(0).cast("long"), lambda sum_, c: sum_ + c[count]))

    def next_potential(smaller: Column, s: Column) -> Column:
        without = [F.when(s.bitwiseAND(1 << i) != 0, smaller[s - (1 << i)]).otherwise(0) for i in range(n)]
        return F.array_append(smaller, F.call_function("div", factorial(n) * F.col("docs")[s] + sum(without), F.bit_count(s).cast("long")))

    games = cells.select("part", F.aggregate("cells", F.lit(0).cast("long"), lambda sum_, c: sum_ + c["docs"]).alias("total"),
                         *[worth(c).alias(c) for c in ("docs", "good", "toxic")])
    # Potentials times the number of orders, so that they are whole numbers.
    games = games.withColumn("potential", F.aggregate(F.sequence(F.lit(1), F.lit(everything)), F.array(F.lit(0).cast("long")), next_potential))

    orders = F.split(F.lit(" ".join(map("".join, permutations(filters)))), " ")
    places = F.transform(F.sequence(F.lit(1), F.lit(n)), lambda k: F.pow(F.lit(2), F.instr(F.lit(filters), F.substr("filter_order", k, F.lit(1))) - 1).cast("int"))
    steps = (games.withColumn("filter_order", F.explode(orders)).withColumn("places", places)
             .select("*", F.posexplode("places").alias("before", "own"))
             .withColumn("before", F.aggregate(F.slice("places", F.lit(1), F.col("before")), F.lit(0), lambda a, b: a + b)))
    own, before = F.col("own"), F.col("before")

    def removed(count: str) -> Column:
        return F.col(count)[before + own] - F.col(count)[before]

    return steps.select(
        "part", "filter_order", (F.bit_count("before") + 1).cast("int").alias("step"),
        (F.col("total") - F.col("docs")[before + own]).alias("kept"), removed("docs").alias("removed"),
        (F.col("docs")[own] - removed("docs")).alias("redundant"),
        (F.col("docs")[everything] - F.col("docs")[everything - own]).alias("unique_fails"),
        removed("good").alias("good_lost"), removed("toxic").alias("toxic_lost"),
        (F.col("potential")[everything] - F.col("potential")[everything - own]).alias("shapley"))


def filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of five content filters over the whole `documents` table, per language."""
    return audit(failed_filters(read_documents(spark, base_dir)), read_table(spark, base_dir, "labels"))
