"""The one-pass funnel equals the per-action aggregates merged by full joins."""

from pyspark.sql import functions as F

from jobpulse.operators import funnel
from jobpulse.operators.tracking import tracked_events
from jobpulse.sources.tables import Tables
from tests.compare import rows_of
from tests.conftest import data_dir


def test_one_pass_equals_merged_and_sql_views(spark):
    log = Tables(spark, data_dir("odd")).log()
    ev = tracked_events(log)
    one = funnel.hourly_funnel(ev)
    merged = funnel.merge_metrics(funnel.click_metrics(ev),
                                  funnel.action_counts(ev, "conversion"),
                                  funnel.action_counts(ev, "qualified"),
                                  funnel.action_counts(ev, "unqualified"))
    sql = funnel.action_views_sql(spark, ev).select(*funnel.FUNNEL_COLUMNS)
    assert rows_of(one.collect()) == rows_of(merged.collect()) == rows_of(sql.collect())


def test_counts_add_up_to_tracked_rows(spark):
    log = Tables(spark, data_dir("sf0.001")).log()
    ev = tracked_events(log)
    tot = funnel.hourly_funnel(ev).agg(*[F.sum(c) for c in ["clicks", "conversion", "qualified_application",
                                                            "disqualified_application"]]).first()
    assert sum(v or 0 for v in tot) == ev.count()


def test_flagship_plan_scans_log_once_without_python(spark):
    from jobpulse.plans.core import hourly_facts
    df = hourly_facts(spark, data_dir("sf0.001"))
    df.collect()
    # The adaptive plan prints its final plan first, then the initial one.
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    scans = [ln for ln in plan.splitlines() if "FileScan" in ln]
    # The log was scanned once to store the load's rows; facts read these once, and jobs twice (with and without events).
    assert not any("log_tracking" in ln for ln in scans)
    assert len([ln for ln in scans if "load_rows" in ln]) == 1 and "ReusedExchange" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
