"""Mix sources to target weights by splitting exact block quotas down a tree.

Each source's documents are dealt into blocks by a seeded hash. A source's
target makes its quota: so many whole passes over its blocks, then a seeded
permutation of them up to the target. The block in which the target falls is
cut by document, so a source misses its target by less than the smallest
document left out of that block.

The drawn blocks are divided among the output shards by a tree: at each node
they are put in random order and halved (or cut in the shards' proportion),
which gives each side its number of every source's blocks by the multivariate
hypergeometric law, with exact totals. No block is drawn twice for one pass.
Documents are then put in random order within their shard.

All of it is built-in expressions and joins; the tables of sources and blocks
are small next to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpulse.llm.common import bind, read_documents, stored
from jobpulse.operators.joins import broadcast_if_small

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SHARDS = 16
BLOCK_DOCUMENTS = 2048
SEED = 17


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, place, source_size, n_docs, target) from (source, size, rows) units.

    Sources in code point order, null last, take the weights in turn and share
    the total size by them. A target stops at `max_repeats` times its source's
    size; the excess is shared again by weight. Sorted by limit over weight,
    the sources that reach their limit come first, so one running sum finds the
    level at which the others stand.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("n_docs"))
    every = Window.partitionBy(F.lit(0))
    ranked = totals.withColumn("place", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.array(*[F.lit(float(w)) for w in weights])[F.col("place") % len(weights)]
    limited = ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_repeats))) \
        .withColumn("reach", F.col("most") / F.col("weight"))
    rising = every.orderBy("reach", "place")
    level = (F.sum("source_size").over(every)
             - F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) \
        / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    levels = limited.withColumn("level", level)
    first_below = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "place", "level"))).over(every)["level"]
    return levels.withColumn("final", first_below).select(
        "source", "place", "source_size", "n_docs",
        F.least("most", F.coalesce(F.col("final") * F.col("weight"), F.col("most"))).alias("target"))


def split_among_shards(tickets: DataFrame, shards: int) -> DataFrame:
    """Give each ticket (place, block, pass) a shard, by random cuts down a tree of shards."""
    tree = tickets.select("place", "block", "pass", F.lit(0).alias("first"), F.lit(shards).alias("width"))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("first")
        order = F.xxhash64(F.lit(SEED), F.lit(level), "place", "block", "pass")
        half = F.floor(F.col("width") / 2).cast("int")
        odd = F.pmod(F.xxhash64(F.lit(level), "first"), F.lit(1000)) / 1000  # draws the side of an odd ticket
        cut = F.floor(F.count("*").over(node) * half / F.col("width") + odd)
        left = F.row_number().over(node.orderBy(order, "place", "block", "pass")) <= cut
        tree = tree.withColumn("left", left & (half > 0)).select(
            "place", "block", "pass",
            F.when(F.col("left"), F.col("first")).otherwise(F.col("first") + half).alias("first"),
            F.when(F.col("left"), half).otherwise(F.col("width") - half).alias("width"))
    return tree.select("place", "block", "pass", F.col("first").alias("shard"))


def _fitting(members, room):
    """Mark the members, in random order, that still fit into the room."""
    def take(acc, x):
        fits = x["words"] <= acc["room"]
        return F.struct(F.when(fits, acc["room"] - x["words"]).otherwise(acc["room"]).alias("room"),
                        F.array_append(acc["fits"], fits).alias("fits"))
    start = F.struct(room.alias("room"), F.array().cast("array<boolean>").alias("fits"))
    return bind(F.aggregate(members, start, take)["fits"],
                lambda fits: F.transform(members, lambda m, i: m.withField("fits", fits[i])))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


class Mix:
    """What the mix takes of `docs`.

    A document's source and block follow from its own columns, so its shards are
    looked up in tables of sources and blocks, and of the few documents in the
    blocks that the targets cut; the documents themselves are not shuffled while
    those tables are small enough to send to all executors.

    `units` has one row per distinct document (equal in id, source and size in
    words), with the number of its `rows`. Null texts have size 0; null sources
    are a source of their own; repeated rows are taken or left together; an empty
    table gives an empty mix.
    """

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 weights=WEIGHTS, max_repeats: int = MAX_REPEATS, shards: int = SHARDS, block_documents: int = BLOCK_DOCUMENTS):
        self.block_documents = block_documents
        self.units = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
                            .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "sizes")
        self.sources = stored(source_targets(self.units, weights, max_repeats), "sources")
        dealt = self._dealt(self.units)

        # Whole passes, then blocks in random order while there is room below the target.
        passes = F.least(F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + 1e-12), F.lit(max_repeats))
        order = Window.partitionBy("place").orderBy(F.xxhash64(F.lit(SEED + 1), "place", "block"), "block")
        words_before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        blocks = stored(
            dealt.groupBy("place", "block", "source_size", "target").agg(F.sum(F.col("size") * F.col("rows")).alias("words"))
            .withColumn("passes", passes.cast("int"))
            .withColumn("room", F.col("target") - F.col("passes") * F.col("source_size") - words_before)
            .select("place", "block", "passes", "room", (F.col("room") > 0).alias("more"),
                    ((F.col("room") > 0) & (F.col("words") > F.col("room"))).alias("cut")), "blocks")

        drawn = F.col("passes") + F.col("more").cast("int")
        tickets = blocks.where(drawn > 0).select("place", "block", F.explode(F.sequence(F.lit(1), drawn)).alias("pass"))
        seats = split_among_shards(tickets, shards).groupBy("place", "block").agg(
            F.sort_array(F.collect_list(F.struct("pass", "shard")))["shard"].alias("seats"))
        self.seats = stored(blocks.join(seats, ["place", "block"], "left")
                            .withColumn("seats", F.coalesce("seats", F.array().cast("array<int>"))), "seats")

        # The block that the target cuts: bounded by `block_documents`, one per source.
        key = F.xxhash64(F.lit(SEED + 2), "doc_id", "size").alias("order")
        members = F.sort_array(F.collect_list(F.struct(key, (F.col("size") * F.col("rows")).alias("words"), "doc_id", "size")))
        self.fitting = stored(dealt.join(broadcast_if_small(self.seats.where("cut")), ["place", "block"])
                              .groupBy("place", "block", "room").agg(members.alias("members"))
                              .select("place", F.explode(_fitting(F.col("members"), F.col("room"))).alias("m")).where("m.fits")
                              .select("place", "m.doc_id", "m.size", F.lit(True).alias("fits")), "fitting")

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """`rows` (doc_id, source, size, ...) with the figures of their sources, and their blocks."""
        blocks = F.greatest(F.ceil(F.col("n_docs") / self.block_documents), F.lit(1))
        sources = broadcast_if_small(self.sources.withColumnRenamed("source", "name"))
        return (rows.join(sources, F.col("source").eqNullSafe(F.col("name")))
                .withColumn("block", F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "size"), blocks)).drop("name", "n_docs"))

    def taken(self, rows: DataFrame) -> DataFrame:
        """`rows` (doc_id, source, size, ...) with `source_size`, `target` and `shards`.

        `shards` names the shard of every copy taken: an empty list leaves the
        document out, two entries take it twice.
        """
        fitting = broadcast_if_small(self.fitting.select("place", F.col("doc_id").alias("_id"), F.col("size").alias("_size"), "fits"))
        shards = F.when(F.col("cut") & F.col("fits").isNull(), F.slice("seats", F.lit(1), F.col("passes"))).otherwise(F.col("seats"))
        found = self._dealt(rows).join(broadcast_if_small(self.seats.select("place", "block", "passes", "cut", "seats")), ["place", "block"]).alias("d")
        same = (F.col("d.place") == F.col("f.place")) & F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("size") == F.col("_size"))
        return found.join(fitting.alias("f"), same, "left").select(*[F.col(f"d.{c}") for c in rows.columns], "source_size", "target", shards.alias("shards"))


def mixture(docs: DataFrame, **parameters) -> DataFrame:
    """What the mix takes of each distinct document: (doc_id, source, size, rows, source_size, target, shards); see `Mix`."""
    mix = Mix(docs, **parameters)
    return mix.taken(mix.units)


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents that the mix takes, repeated as often as it takes them, with their own columns.

    Every output partition holds its shards one after the other, each in random order.
    """
    mix = Mix(docs, id_col, text_col, source_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       F.struct(*docs.columns).alias("own"))
    copies = mix.taken(rows).select("doc_id", "own", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(SEED + 3), "shard", "copy", "doc_id")
    return copies.sortWithinPartitions("shard", order).select("own.*")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mix takes of every document of the `documents` table, in words."""
    m = mixture(read_documents(spark, base_dir)).withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return m.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
