"""Repairs against a search over all edits, on made-up turns."""

import hashlib
import random
from itertools import product

import pytest

from jobpulse.llm import conversation_repair as repair

def sound(roles):
    body = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (body != "" and body == "ua" * (len(body) // 2))


def cheapest(turns):
    """Cost and audit over all edits, with up to two insertions before each turn and at the end."""
    per_turn = []
    for t in turns:
        more = 3 * t.isupper()
        own = [("D", 4, "")] + ([] if t == "x" else [("K", more, t.lower()), ("R", 3 + more, "u"), ("R", 3 + more, "a")])
        per_turn.append([("I" * len(i) + letter, 3 * len(i) + cost, i + role) for i in ("", "u", "a", "ua", "au") for letter, cost, role in own])
    per_turn.append([("I" * len(i), 3 * len(i), i) for i in ("", "u", "a", "ua", "au")])
    return min((sum(c for _, c, _ in edits), "".join(e for e, *_ in edits)) for edits in product(*per_turn)
               if sound("".join(r for *_, r in edits)))


@pytest.mark.parametrize("segment", [1, 2, 32])
def test_finds_the_alphabetically_first_of_the_cheapest_repairs(monkeypatch, segment):
    monkeypatch.setattr(repair, "SEGMENT", segment)
    rng = random.Random(segment)
    cases = ["", *"suaoxSUAO", *("".join(rng.choices("suauauaoxSUAO", k=rng.randrange(2, 4))) for _ in range(40))]
    for turns in cases:
        cost, edits = repair.cheapest_edits.__wrapped__(turns)
        assert (cost, edits.translate(str.maketrans("UAua", "IIRR"))) == cheapest(turns), turns


def test_long_conversations_take_time_in_proportion():
    cost, edits = repair.cheapest_edits("s" + "uaUx" * 5_000)  # without segments this would take hours
    assert (cost, edits) == (8 * 5_000, "K" + "KKDD" * 5_000)


def test_reports_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi"), (1, 3, "assistant", "Hi"),
            (2, None, "user", " \t"), (2, None, None, None), (3, 5, "assistant", "Yes."), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me!\n"),
            (5, 0, "user", "long " * 100_000 + ".")]
    turns = spark.createDataFrame([(*r, "z", 0) for r in rows], "conv_id long, turn long, role string, text string, at string, nth int")
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns, ids).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (1, 0, 1, 1, 1, 7, "KKKD", sha("system:Be kind.", "user:Hello?", "assistant:Hi")),
        2: (0, 2, 0, 0, 1, 8, "DD", sha("")),
        3: (0, 0, 0, 0, 0, 3, "IK", sha("user:", "assistant:Yes.")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        5: (0, 0, 0, 0, 0, 3, "KI", sha("user:" + "long " * 100_000 + ".", "assistant:")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Who?", "assistant:Me!\n"))}
    assert repair.repair_report(turns.limit(0), ids.limit(0)).count() == 0
    turns_after = repair.Repair(turns.where("conv_id = 3")).repaired().orderBy("at", "nth").collect()
    assert [(r.role, r.text) for r in turns_after] == [("user", ""), ("assistant", "Yes.")]
