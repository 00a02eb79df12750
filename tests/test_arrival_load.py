"""Loads by arrival count every row once, however the log arrives and wherever a load stops."""

import pytest
from pyspark.sql import functions as F

from jobpulse.plans import warehouse
from jobpulse.plans.sqlfiles import reference_sql
from jobpulse.sources.loads import Loads
from jobpulse.sources.tables import Tables, table_path
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def test_many_loads_with_stops_give_the_facts_of_one(spark, scratch, monkeypatch):
    base = data_dir("odd")
    log, path = Tables(spark, base).log(), table_path(scratch, "log_tracking")
    Tables(spark, base).jobs().write.parquet(table_path(scratch, "job"))
    part = F.pmod(F.xxhash64("create_time", "ua"), F.lit(3))
    real = Loads.append

    def stop_before_the_ledger(self, facts, load):
        facts.write.mode("overwrite").parquet(f"{self.root}/facts/load={load}")
        raise InterruptedError
    for k in range(3):
        # Rows of an earlier part come again, as copies do.
        log.where((part == k) | ((part == 0) & (F.col("job_id") % 2 == 0))).coalesce(1).write.mode("append").parquet(path)
        if k == 1:
            monkeypatch.setattr(Loads, "append", stop_before_the_ledger)
            with pytest.raises(Exception, match="InterruptedError"):
                warehouse.arrival_load(spark, scratch, work_dir=f"{scratch}/work")
            monkeypatch.setattr(Loads, "append", real)
        out = warehouse.arrival_load(spark, scratch, f"2026-06-0{k + 1} 00:00:00", f"{scratch}/work")
    assert_same(out, duck(base), reference_sql("arrival_load"))
    loads = Loads(spark, f"{scratch}/work/loads")
    assert loads.finished().count() == 3 and loads.facts().select("latest_update_time").distinct().count() == 3
    assert spark.read.parquet(f"{scratch}/work/rejects").count() > 0


def test_a_finished_load_is_not_added_again(spark, scratch):
    facts = Tables(spark, data_dir("sf0.001")).warehouse()
    loads = Loads(spark, scratch)
    assert loads.facts().count() == 0
    assert loads.append(facts, "one") and not loads.append(facts, "one") and loads.append(facts.limit(3), "two")
    assert loads.facts().count() == facts.count() + 3 and loads.facts("two").count() == 3
    with pytest.raises(ValueError):
        loads.append(facts, "../three")
