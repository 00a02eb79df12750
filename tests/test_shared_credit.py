"""Shared conversions and shared users against plain computations, on rows made up for the test."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobpulse.operators import credit, related
from jobpulse.plans.journeys import multi_touch_attribution
from jobpulse.plans.sqlfiles import reference_sql
from jobpulse.sources.tables import Tables
from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tests.test_journeys_and_loads import _log


def test_hand_worked_chain(spark):
    # A conversion comes before a click of the same second. So the journeys are 1 converts, 2 converts, 1 lost, 2 converts:
    # three in four. Without 1 it is half of them, without 2 a quarter.
    log = _log(spark, [(10, "click", 1, "u", 7, 1), (20_000, "click", 2, "u", 7, 1), (20_000, "conversion", 5, "u", 7, 0), (30_000, "conversion", 9, "u", 7, 0),
                       (10, "click", 1, "v", 7, 1), (10, "click", 2, "w", 7, 1), (11, "conversion", 2, "w", 7, 0), (5, "conversion", 2, None, 7, 0)])
    out = {r.publisher_id: (r.removal_effect, r.credit) for r in credit.multi_touch_attribution(log).collect()}
    assert out == {1: (pytest.approx(1 / 3), pytest.approx(1)), 2: (pytest.approx(2 / 3), pytest.approx(2)), None: (None, 1.0)}


def removed(steps, gone):
    """Chance to convert if steps to one publisher end the journey, by following the chain for long."""
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n
    at, converted = {credit.START: 1.0}, 0.0
    for _ in range(100):
        new = {}
        for (a, b), n in steps.items():
            p = at.get(a, 0) * n / leaving[a]
            if b == credit.CONVERTED:
                converted += p
            elif b not in (credit.LOST, gone):
                new[b] = new.get(b, 0) + p
        at = new
    return converted


def test_effects_equal_a_walk_through_the_chain(spark):
    log = Tables(spark, data_dir("sf0.01")).log()
    events = credit.user_actions(log, ("click", "conversion"))
    steps = {(r["from"], r["to"]): r["steps"] for r in credit.journey_steps(events).collect()}
    whole = {(r["from"], r["to"]): r["steps"] for r in credit.journey_steps(events, 10**18).collect()}  # one bucket for all time
    assert steps == whole
    effects = credit.removal_effects(steps)
    for publisher in random.Random(1).sample(sorted(effects), 4):
        assert effects[publisher] == pytest.approx(1 - removed(steps, publisher) / removed(steps, None), abs=1e-9)
    out = multi_touch_attribution(spark, data_dir("sf0.01"))
    assert out.agg(F.sum("credit")).first()[0] == pytest.approx(events.where("custom_track = 'conversion'").count())


@pytest.mark.parametrize("busy_jobs, block_jobs", [(1000, 256), (3, 2), (0, 1)])
def test_related_jobs_whatever_the_blocks_and_busy_users(spark, busy_jobs, block_jobs):
    t = Tables(spark, data_dir("odd"))
    got = related.related_jobs(t.log(), t.jobs(), busy_jobs=busy_jobs, block_jobs=block_jobs)
    assert_same(got, duck(data_dir("odd")), reference_sql("related_jobs"))


@pytest.mark.parametrize("busy_jobs", [0, 16, 1000])
def test_few_pairs_of_busy_users_are_enough(monkeypatch, busy_jobs):
    rng = np.random.default_rng(1)
    chance = np.concatenate([np.full(60, 0.7), np.full(600, 0.004)])  # sixty users click most of the jobs
    clicked = rng.random((400, len(chance))) < chance * rng.uniform(0.2, 1.4, (400, 1))
    clicked[:, 0] |= ~clicked.any(axis=1)
    top = np.argsort(-clicked.sum(axis=1))[:related.TOP_JOBS]
    tops = [sum(int(clicked[j, u]) << k for k, j in enumerate(top)) for u in range(len(chance))]
    tops = np.array(tops, np.uint64).view(np.int64)
    rows = pa.RecordBatch.from_pydict({"job_id": np.arange(400), "users": [np.flatnonzero(c) for c in clicked], "tops": [tops[c] for c in clicked]})
    jobs = pa.Table.from_batches(related._with_least([rows], 10))

    made, slices = [], related._slices
    monkeypatch.setattr(related, "_slices", lambda pairs, most: made.append(pairs.sum()) or slices(pairs, most))
    got = Counter(zip(*related._best_in_block(jobs, jobs, 10, busy_jobs, 50).to_pydict().values()))

    shared, users = clicked.astype(int) @ clicked.T.astype(int), clicked.sum(axis=1)
    want = Counter()
    for a in range(400):
        best = sorted((b for b in range(400) if b != a and shared[a, b]), key=lambda b: (-shared[a, b], users[b], b))[:10]
        want.update((a, b, shared[a, b]) for b in best)
    assert got == want
    if busy_jobs < 100:
        assert sum(made) < shared.sum() / 2
