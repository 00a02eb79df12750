"""Audiences against exact sets of users."""

from collections import defaultdict

import pytest

from jobpulse.operators import publishers
from jobpulse.plans.publishers import publisher_audience_overlap
from jobpulse.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_shared_audiences_are_near_the_exact_ones(spark, name):
    users = defaultdict(set)
    for r in Tables(spark, data_dir(name)).log().where("custom_track = 'click' and uid is not null").collect():
        users[r.publisher_id or 0].add(r.uid)
    got = publisher_audience_overlap(spark, data_dir(name)).collect()
    assert {(r.publisher_id, r.other_publisher_id) for r in got} == {(a, b) for a in users for b in users if a < b}
    for r in got:  # all of these are small enough to be exact
        a, b = users[r.publisher_id], users[r.other_publisher_id]
        assert tuple(r)[2:5] == (len(a), len(b), len(a & b)) and r.overlap == pytest.approx(len(a & b) / len(a | b))


def test_large_audiences_are_estimated(spark):
    rows = spark.range(400_000).selectExpr("'click' custom_track", "cast(id as string) uid", "1L publisher_id").unionAll(
        spark.range(300_000, 900_000).selectExpr("'click'", "cast(id as string)", "2L"))
    r = publishers.audience_overlap(rows).first()
    assert abs(r.users / 400_000 - 1) < 0.05 and abs(r.other_users / 600_000 - 1) < 0.05
    assert abs(r.shared_users - 100_000) < 0.05 * 900_000 and abs(r.overlap - 1 / 9) < 0.05
