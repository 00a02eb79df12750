"""User journeys, whole scheduled runs and imports, on rows made up for the test or the smallest tables."""

import datetime as dt
import json

from pyspark.sql import functions as F

from jobpulse.functions.event_time import GREGORIAN_TO_UNIX_TICKS, uuid_v1_text
from jobpulse.operators import journeys
from jobpulse.plans import core, lake, models, warehouse
from jobpulse.schemas import LOG_COLUMNS, LOG_SCHEMA
from jobpulse.sources.tables import FORMAT_KEY, SOURCE_KEY, Tables, table_path
from jobpulse.streaming.store import EventStore
from tests.compare import rows_of
from tests.conftest import data_dir


def _log(spark, rows):
    """Log rows from (second, action, publisher, uid, job, bid); other columns null."""
    df = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)],
                               "n long, t long, custom_track string, publisher_id long, uid string, job_id long, bid int")
    df = df.withColumn("create_time", uuid_v1_text(F.col("t") * 10_000_000 + F.lit(GREGORIAN_TO_UNIX_TICKS), F.lit(0), F.col("n")))
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA])


def test_conversions_go_to_the_last_earlier_click(spark):
    log = _log(spark, [
        (100, "click", 1, "u", 7, 1), (5000, "click", 3, "u", 7, 1), (5000, "click", 2, "u", 7, 1), (20_000, "conversion", 9, "u", 7, 0),
        (5000, "conversion", 9, "u", 7, 0),  # clicks at the same time do not count
        (30_000, "conversion", None, None, 7, 0), (30_000, "conversion", 1, "u", 8, 0)])
    out = {r.publisher_id: tuple(r)[1:] for r in journeys.conversion_attribution(log).collect()}
    assert out == {9: (2, 0, None), 0: (1, 0, None), 1: (1, 1, 4900 / 3600), 2: (0, 1, 15_000 / 3600), None: (0, 2, None)}


def test_repeated_clicks_at_the_edges_of_the_window(spark):
    at = 1_800 * 10
    log = _log(spark, [(at - 1, "click", 1, "u", 7, 1), (at + 1799, "click", 2, "u", 7, 2), (at + 3600, "click", 2, "u", 7, 3),
                       (at + 3600, "click", 2, "u", 7, 3), (at, "click", 1, None, 7, 3), (at + 1, "click", 1, None, 7, None)])
    out = {r.publisher_id: tuple(r)[2:] for r in journeys.repeat_click_spend(log).collect()}
    assert out == {1: (3, 4, 0, 0), 2: (3, 8, 1, 2)}


def test_better_publishers_score_higher(spark):
    rows = [r for r in models.publisher_quality_score(spark, data_dir("sf0.01")).collect() if None not in tuple(r)]
    better = [(a, b) for a in rows for b in rows if a[1:4] != b[1:4] and a.conversion_rate >= b.conversion_rate
              and a.unqualified_share <= b.unqualified_share and a.flagged_share <= b.flagged_share]
    assert better and all(a.score > b.score for a, b in better)


def test_whole_run_loads_the_log_after_ingestion(spark, scratch):
    base = data_dir("sf0.001")
    got = warehouse.ingest_and_load(spark, base, work_dir=f"{scratch}/work", out_dir=f"{scratch}/facts")
    source = Tables(spark, base)
    source.jobs().write.parquet(table_path(f"{scratch}/after", "job"))
    EventStore(spark, f"{scratch}/work").log().write.parquet(table_path(f"{scratch}/after", "log_tracking"))
    cutoff = warehouse.load_cutoff(spark, base).first()["cutoff"]
    want = core.hourly_facts(spark, f"{scratch}/after", cutoff)
    shared = [c for c in want.columns if c in got.columns]
    assert got.count() and rows_of(got.select(*shared).collect()) == rows_of(want.select(*shared).collect())
    # A warehouse loaded later than any event: nothing is appended.
    late = source.warehouse().withColumn("latest_update_time", F.lit(dt.datetime(9999, 1, 1)))
    late.write.parquet(table_path(f"{scratch}/late", "hourly_facts"))
    for name in ("job", "log_tracking", "tracking_messages"):
        spark.read.parquet(source.path(name)).write.parquet(table_path(f"{scratch}/late", name))
    assert warehouse.ingest_and_load(spark, f"{scratch}/late").isEmpty()


def test_import_keeps_values_and_sets_unfit_lines_aside(spark, scratch):
    row = dict.fromkeys(LOG_COLUMNS) | {"create_time": "x", "dl": 'a,"b"\n\\N\r|\t', "dt": "", "ts": " null ", "ua": "007", "bid": 3, "job_id": 2**40}
    unfit = [json.dumps(row | {"bid": "three"}), json.dumps(row | {"more": 1}), '{"create_time": "x"}', "no json", "",
             json.dumps(row | {"create_time": None})]
    lines = spark.createDataFrame([(json.dumps(row),)] * 2 + [(u,) for u in unfit], "value string")
    out = lake.import_log(lines, scratch)
    assert out.columns == LOG_COLUMNS and [r.asDict() for r in out.collect()] == [row, row]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/rejects").collect()) == sorted(unfit)


def test_tables_in_another_file_format(spark, scratch):
    base = data_dir("sf0.001")
    want = rows_of(core.hourly_funnel(spark, base).collect())
    Tables(spark, base).log().write.orc(table_path(scratch, "log_tracking", "orc"))
    spark.conf.set(FORMAT_KEY, "orc")
    try:
        assert rows_of(core.hourly_funnel(spark, scratch).collect()) == want
    finally:
        spark.conf.unset(FORMAT_KEY)


def test_the_log_comes_from_a_connector_with_its_options(spark, scratch):
    base = data_dir("sf0.001")
    log = Tables(spark, base).log()
    want = rows_of(core.hourly_funnel(spark, base).collect())
    log.write.orc(f"{scratch}/log")
    log.write.parquet(f"{scratch}/log/other.orc_")
    source = f"{SOURCE_KEY}.log_tracking."
    settings = {"format": "orc", "option.path": f"{scratch}/log", "option.pathGlobFilter": "*.orc", "option.recursiveFileLookup": "true"}
    try:
        for k, v in settings.items():
            spark.conf.set(source + k, v)
        got = Tables(spark, "/nowhere").log()
        assert got.columns == log.columns and got.count() == log.count()
        assert rows_of(core.hourly_funnel(spark, "/nowhere").collect()) == want
    finally:
        for k in settings:
            spark.conf.unset(source + k)
