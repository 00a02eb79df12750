"""Repair the role structure of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Turns may be kept, deleted or given another role, and
empty turns may be inserted; every edit has an integer cost. The states between
the edits form a lattice: how many turns are done, and whose turn was last.

The cheapest way through it is found by the auction algorithm for shortest
paths (Bertsekas, 1991). Every node has a price; a path grows from the start to
the neighbour that is cheapest with its price, or, where its last node is priced
below that, raises this price and steps back. Prices never exceed the true
distance to the end, and equal it along the path found. All arcs of all
cheapest paths are then tight: their cost is the difference of the prices at
their ends. Following tight arcs in the order of their letters gives the
alphabetically first of the cheapest repairs.

Texts stay where Spark put them. One character per turn is gathered to price a
conversation, so even a very long one costs its task little memory.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.common import sha256_in_order, stored

KEEP, INSERT, REROLE, DELETE, UNENDED = 0, 3, 3, 4, 3  # costs; the last is added to a turn that stays without an end
#: Whose turn was last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Who may speak next, besides a system turn at the start.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Turns priced together; the prices at the border to later turns are final by then.
SEGMENT = 8
#: Stands for the end of a conversation, where only a sound one may stop.
END = "."

Arc = tuple[str, int, int]  # letter of the edit, cost, node reached


@lru_cache
def arcs(turn: str, last: int) -> list[Arc]:
    """Edits possible before a turn, in the order of their names.

    `last` is who spoke last. `turn` is the next turn: the initial of its role (s, u, a, or o for others),
    upper case if its text breaks off, or x if it must go. Nodes are numbered
    four to a turn; those reached are counted from the first one here. An edit's letter tells what stands afterwards: K the turn
    itself, D nothing, u or a the turn with that role, U or A an inserted turn
    of that role. Sorted by the audit's letters, D, I (inserted), K and R (new
    role), they stand in the order used here.
    """
    to = NEXT[last]
    inserted = ("A" if to == ASSISTANT else "U", INSERT, to)
    if turn == END:
        return [inserted] if last in (SYSTEM, USER) else [("", 0, 4 + last)]
    found = [("D", DELETE, 4 + last), inserted]
    if turn != "x":
        more = UNENDED * turn.isupper()
        role = ROLES.get(turn.lower())
        if role == to or (role == SYSTEM and last == START):
            found.append(("K", KEEP + more, 4 + role))
        found.append(("a" if to == ASSISTANT else "u", REROLE + more, 4 + to))
    return found


def converged_prices(turns: str, border: list[int]) -> list[int]:
    """Prices of all nodes of some turns, exact for the first four; `border` has those after the last turn.

    The auction runs once from each of the first four nodes and keeps the prices.
    """
    last = 4 * len(turns)
    price = [0] * last + border
    for origin in range(4):
        path = [origin]
        while path[-1] < last:
            node = path[-1]
            here = node - node % 4
            cost, to = min([(cost + price[here + to], here + to) for _, cost, to in arcs(turns[node // 4], node % 4)])
            if price[node] == cost:
                path.append(to)
            else:
                price[node] = cost
                if node != origin:
                    path.pop()
    return price


def first_tight_path(turns: str, price: list[int], origin: int) -> tuple[str, int]:
    """The alphabetically first way along tight arcs through some turns: its edits and the state it ends in.

    Prices off the cheapest paths may be low, so a tight arc can lead nowhere; such nodes are left again.
    """
    last, dead = 4 * len(turns), set()
    path, letters = [origin], []
    while path[-1] < last:
        node = path[-1]
        here = node - node % 4
        for letter, cost, to in arcs(turns[node // 4], node % 4):
            if price[node] == cost + price[here + to] and here + to not in dead:
                path.append(here + to)
                letters.append(letter)
                break
        else:
            dead.add(path.pop())
            letters.pop()
    return "".join(letters), path[-1] - last


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the repair of a conversation, given as one character per turn (see `arcs`)."""
    segments = [turns[i:i + SEGMENT] for i in range(0, len(turns), SEGMENT)] + [END]
    cost, borders = 0, [[0] * 4]
    for segment in reversed(segments):
        prices = converged_prices(segment, borders[-1])[:4]
        least = min(prices)  # taken off, so that prices stay small however long the rest is
        cost += least
        borders.append([p - least for p in prices])
    cost += borders.pop()[START]
    state, edits = START, []
    for segment in segments:
        found, state = first_tight_path(segment, converged_prices(segment, borders.pop()), state)
        edits.append(found)
    return cost, "".join(edits)


class Repair:
    """The cheapest repair of every conversation in `turns` (conv_id, turn, role, text).

    Turns are ordered by `turn`, nulls first; those of one number by role and text.
    A turn is blank (no word), else a duplicate (its role and text stood earlier in
    the conversation), else truncated (its last character but white space is none
    of ``.!?``), else sound. Blank and duplicate turns are always deleted. Null
    roles and texts read as empty, and rows with a null `conv_id` are one
    conversation. Other columns are left out. An empty table gives empty results.
    """

    def __init__(self, turns: DataFrame):
        keys = ["conv_id", "turn", "role", "text"]
        rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
        # Ranges split a long conversation over tasks. The rows are stored with their numbers, which a rerun might change.
        self.turns = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                            .withColumn("at", F.monotonically_increasing_id()), "turns")
        marked = self.turns.select(
            "conv_id", "turn", "at", F.substring("role", 1, 1).alias("initial"),
            F.unhex(F.sha2(F.to_json(F.struct("role", "text")), 256)).alias("content"),
            (~F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))).alias("blank"),
            F.regexp_like("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z")).alias("ended"))
        first = marked.groupBy("conv_id", "content").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
        fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("ended"), "truncated")
        role = F.when(F.col("initial").isin(*ROLES), F.col("initial")).otherwise("o")
        code = F.when(F.col("fault") == "truncated", F.upper("role")).when(F.col("fault").isNull(), F.col("role")).otherwise("x")
        rows = F.sort_array(F.collect_list(F.struct("at", "turn", "role", "code")))
        gathered = (marked.join(first, "at", "left").select("conv_id", "turn", "at", role.alias("role"), fault.alias("fault"))
                    .withColumn("code", code).groupBy("conv_id")
                    .agg(rows.alias("rows"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]))

        @F.pandas_udf("struct<cost:long,edits:string>")
        def repair_of(turns: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([cheapest_edits(t) for t in turns], columns=["cost", "edits"])

        self.plans = stored(gathered.withColumn("repair", repair_of(F.array_join("rows.code", ""))).select("*", "repair.*").drop("repair"), "repairs")

    def report(self) -> DataFrame:
        """Per conversation: faults, missing turn numbers (`gaps`), neighbours whose roles
        may not follow each other (`illegal`), and cost and letters of the repair.

        `audit` has a letter an edit: K keep, D delete, R new role, I insert.
        """
        numbers = F.array_distinct(F.array_compact("rows.turn"))
        legal = F.regexp_count(F.array_join("rows.role", ""), F.lit("(?=su|ua|au)"))
        return self.plans.select(
            "conv_id", F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long").alias("gaps"),
            "blank", "duplicate", "truncated", (F.size("rows") - 1 - legal).cast("long").alias("illegal"),
            "cost", F.translate("edits", "UAua", "IIRR").alias("audit"))

    def repaired(self) -> DataFrame:
        """(conv_id, at, nth, role, text): the turns after the repair, in the order of `at` and `nth`."""
        # The edits of each old turn, with the insertions before it and, at the end, behind it.
        edits = F.regexp_extract_all("edits", F.lit("[UA]*[DKua](?:[UA]+$)?"), F.lit(0))
        steps = self.plans.select(F.explode(F.arrays_zip(F.col("rows.at").alias("at"), edits.alias("edits"))).alias("step")).select("step.*")
        edit = F.col("edit")
        return (self.turns.join(steps, "at")
                .select("conv_id", "at", "role", "text", F.posexplode(F.regexp_extract_all("edits", F.lit("."), F.lit(0))).alias("nth", "edit"))
                .where(edit != "D")
                .select("conv_id", "at", "nth",
                        F.when(edit == "K", F.col("role")).when(F.lower(edit) == "u", "user").otherwise("assistant").alias("role"),
                        F.when(edit.isin("U", "A"), "").otherwise(F.col("text")).alias("text")))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """`Repair.report` and a checksum of the repaired turns for every `conv_id` of `conversations`, with or without turns."""
    repair = Repair(turns)
    turn = F.concat("role", F.lit(":"), "text")
    digests = sha256_in_order(repair.repaired().withColumn("line", turn), "conv_id", ["at", "nth"], "line", "\n")
    ids = conversations.select("conv_id").distinct()
    for part in (repair.report(), digests):
        part = part.withColumnRenamed("conv_id", "_id")
        ids = ids.join(part, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    counts = [c for c, t in ids.dtypes if t == "bigint" and c != "conv_id"]
    return ids.na.fill(0, counts).na.fill({"audit": ""}).withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256")
