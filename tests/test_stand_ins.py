"""Stand-in events keep the log's shares."""

from collections import Counter

import pytest

from jobpulse.operators.stand_ins import TRAITS, lifelike_events
from jobpulse.operators.tracking import tracked_events
from jobpulse.sources.tables import Tables
from tests.compare import rows_of
from tests.conftest import data_dir


@pytest.mark.parametrize("n", [None, 900, 20_000])
def test_shares_match_the_log(spark, n):
    log = Tables(spark, data_dir("odd")).log()
    want = tracked_events(log).select(*TRAITS, "event_hour", "event_micros").collect()
    events = lifelike_events(log, n)
    got = tracked_events(events.join(log.limit(0).select("uid"), how="left")).select(*TRAITS, "event_hour", "event_micros").collect()
    size = n or len(want)
    assert len(got) == size == events.select("event_id").distinct().count() == events.select("create_time").distinct().count()
    for c in (*TRAITS, "event_hour"):
        a, b = Counter(r[c] for r in want), Counter(r[c] for r in got)
        assert b.keys() <= a.keys()
        assert max(abs(a[v] / len(want) - b[v] / size) for v in a) <= 2 / size**0.5, c
    times = [r.event_micros for r in want]
    assert min(times) <= min(r.event_micros for r in got) and max(r.event_micros for r in got) <= max(times)


def test_same_events_on_any_partitioning_and_never_the_logs_own(spark):
    log = Tables(spark, data_dir("sf0.001")).log()
    first = rows_of(lifelike_events(log, 500).collect())
    assert first == rows_of(lifelike_events(log.repartition(7), 500).collect())
    assert first != rows_of(lifelike_events(log, 500, seed=8).collect())
    grown = log.unionByName(lifelike_events(log, 50).drop("event_id").limit(0), allowMissingColumns=True)
    assert lifelike_events(grown, 10).join(grown, "create_time", "left_semi").count() == 0
    assert lifelike_events(log.limit(0), 10).count() == 0
