"""Sketch-based jobs against exact answers, and sessions against a brute force."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from jobpulse.functions.event_time import GREGORIAN_TO_UNIX_TICKS, uuid_v1_text
from jobpulse.operators import activity
from jobpulse.operators.tracking import tracked_events
from jobpulse.schemas import LOG_SCHEMA
from jobpulse.sources.tables import Tables
from tests.conftest import data_dir


def _log(spark, rows):
    """Log rows from (n, time text, action, job, uid); other columns null."""
    df = spark.createDataFrame(rows, "n long, t string, custom_track string, job_id long, uid string")
    ticks = F.unix_micros(F.to_timestamp("t")) * 10 + F.lit(GREGORIAN_TO_UNIX_TICKS)
    df = df.withColumn("create_time", uuid_v1_text(ticks, F.lit(0), F.col("n")))
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in LOG_SCHEMA.fields])


def test_heavy_hitters_against_exact_counts_on_skewed_data(spark):
    # Made-up skewed clicks: job 1 takes a third, jobs 2-4 a few percent, then a long tail.
    rows, n = [], 0
    for job, count in [(1, 3000), (2, 400), (3, 150), (4, 85)] + [(100 + j, 5) for j in range(1000)]:
        for _ in range(count):
            rows.append((n, f"2026-05-0{1 + n % 9} 0{n % 10}:00:{n % 60:02d}", "click", job, "u"))
            n += 1
    log = _log(spark, rows).repartition(7)
    out = {r.job_id: r for r in activity.heavy_hitter_jobs(log).collect()}
    total = n
    exact = {j: c for j, c in [(1, 3000), (2, 400), (3, 150), (4, 85)]}
    assert {j for j, c in exact.items() if c >= 0.01 * total} <= set(out)
    assert all(exact.get(j, 5) >= 0.009 * total for j in out)
    assert all(abs(out[j].clicks_est - exact[j]) <= 0.001 * total for j in out)


def test_sessions_split_on_gaps_over_thirty_minutes(spark):
    # Made-up users and event times for the test.
    t0 = dt.datetime(2026, 5, 4, 23, 40)
    offsets = [0, 10, 40, 70, 100.001, 200, 230]  # minutes; gaps 10, 30, 30, 30.001, 100, 30
    rows = [(i, (t0 + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S.%f"), "click", i, "u1")
            for i, m in enumerate(offsets)]
    rows.append((99, "2026-05-04 23:59:00", "qualified", 7, "u2"))
    out = sorted((r.uid, r.session_start, r.events, r.jobs) for r in activity.user_sessions(_log(spark, rows)).collect())
    starts = [t0 + dt.timedelta(minutes=m) for m in (0, 100.001, 200)]
    assert [(r[0], r[2]) for r in out] == [("u1", 4), ("u1", 1), ("u1", 2), ("u2", 1)]
    assert [r[1] for r in out[:3]] == starts


def test_approx_users_and_quantiles_within_bounds(spark):
    log = Tables(spark, data_dir("sf0.01")).log()
    ev = tracked_events(log, extra_filter=F.col("uid").isNotNull(), more=("uid",)) \
        .withColumn("job_id", F.coalesce("job_id", F.lit(0).cast("bigint")))
    exact = {r[0]: r[1] for r in ev.groupBy("job_id").agg(F.count_distinct("uid")).collect()}
    for r in activity.approx_users_per_job(log).collect():
        e = exact[r.job_id]
        assert (r.users == e) if e < 100 else abs(r.users - e) <= 0.05 * e
    clicks = tracked_events(log, actions=("click",)).withColumn("job_id", F.coalesce("job_id", F.lit(0).cast("bigint")))
    hourly = clicks.groupBy("job_id", "event_date", "event_hour").count()
    per_job = {}
    for r in hourly.collect():
        per_job.setdefault(r.job_id, []).append(r["count"])
    for r in activity.hourly_clicks_quantiles(log).collect():
        vals = sorted(per_job[r.job_id])
        n = len(vals)
        assert r.hours == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_arrival_delay_quantiles_within_rank_bounds(spark):
    from jobpulse.operators import arrivals
    msgs = Tables(spark, data_dir("sf0.01")).messages()
    delays = {}
    for r in arrivals.with_delay(msgs).select("arrival_date", "delay").collect():
        delays.setdefault(r.arrival_date, []).append(r.delay)
    for r in arrivals.delay_quantiles(msgs).collect():
        vals = sorted(delays[r.arrival_date])
        n = len(vals)
        assert r.records == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_publisher_day_sketches_merge_across_days(spark):
    log = Tables(spark, data_dir("sf0.01")).log()
    ev = activity.user_events(log)
    exact = {(r[0], r[1]): r[2] for r in ev.groupBy("publisher_id", "event_date").agg(F.count_distinct("uid")).collect()}
    for r in activity.approx_users_publisher_day(log).collect():
        e = exact[(r.publisher_id, r.event_date)]
        assert (r.users == e) if e < 100 else abs(r.users - e) <= 0.05 * e
    merged = activity.merge_user_sketches(activity.user_sketches_publisher_day(log), ["publisher_id"])
    month = {r[0]: r[1] for r in ev.groupBy("publisher_id").agg(F.count_distinct("uid")).collect()}
    for r in merged.select("publisher_id", F.hll_sketch_estimate("users_sketch").alias("u")).collect():
        e = month[r.publisher_id]
        assert abs(r.u - e) <= 0.05 * e


def test_heavy_hitters_on_log_against_exact_counts(spark):
    log = Tables(spark, data_dir("sf0.01")).log()
    clicks = tracked_events(log, actions=("click",)).withColumn(
        "job_id", F.coalesce("job_id", F.lit(0).cast("bigint")))
    exact = {r[0]: r[1] for r in clicks.groupBy("job_id").count().collect()}
    total = sum(exact.values())
    out = {r.job_id: r for r in activity.heavy_hitter_jobs(log).collect()}
    assert {j for j, c in exact.items() if c >= 0.01 * total} <= set(out)
    assert all(exact[j] >= 0.009 * total for j in out)
    assert all(abs(out[j].clicks_est - exact[j]) <= 0.001 * total for j in out)
    assert all(abs(out[j].share_est - out[j].clicks_est / total) < 1e-12 for j in out)


def test_common_sequences_equal_a_search_through_all_visits(spark):
    log = Tables(spark, data_dir("odd")).log()
    users = defaultdict(set)
    for r in tracked_events(log, more=("uid",)).where("uid is not null").withColumn("row", F.monotonically_increasing_id()).collect():
        users[r.uid].add((r.event_micros, r.custom_track, r.row))
    visits = []
    for events in users.values():
        last = None
        for at, action, _ in sorted(events):
            if last is None or at - last > 30 * 60 * 1_000_000:
                visits.append([])
            visits[-1].append(action)
            last = at
    visits = [v for v in visits if len(v) > 1]
    counts = Counter()
    for visit in visits:
        held = {()}
        for action in visit:
            held |= {(*s, action) for s in held if len(s) < 5}
        counts.update(held - {()})
    want = {s: n for s, n in counts.items() if n >= 0.01 * len(visits)}
    got = activity.action_sequences(log).collect()
    assert {tuple(r.sequence): r.visits for r in got} == want and len(got) == len(want)
    assert all(abs(r.share - r.visits / len(visits)) < 1e-12 for r in got)
    assert activity.action_sequences(log.limit(0)).count() == 0
