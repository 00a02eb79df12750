"""Load facts by arrival: every log row enters the warehouse once, however late it comes.

The log is read as a stream of files, whose checkpoint remembers what is loaded;
the producer's clock plays no part. Repeated rows are recognised by their content
across all loads. Each micro-batch is one load in a ledger (see ``Loads``), so a
run may stop anywhere and start again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators import facts as facts_ops
from jobpulse.operators.funnel import FUNNEL_COLUMNS, hourly_funnel
from jobpulse.operators.stream_views import added_up
from jobpulse.operators.tracking import has_event_time, is_tracked, row_content, with_event_time
from jobpulse.schemas import EVENT_FIELDS, LOG_SCHEMA
from jobpulse.sources.loads import Loads
from jobpulse.sources.streams import stream_files

#: Keeps the contents seen so far on the executors' disks instead of in memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def load_arrivals(spark: SparkSession, log_path: str, jobs: DataFrame, root: str, load_time: str,
                  files_per_trigger: int | None = None) -> Loads:
    """Append the facts of all log rows that arrived since the last call, stamped with `load_time`.

    `root` keeps the loads (`loads`), the stream's checkpoint, and tracked rows
    without an event time (`rejects`).
    """
    loads = Loads(spark, f"{root}/loads")
    spark.conf.set(*STATE_STORE)
    log = stream_files(spark, log_path, LOG_SCHEMA, files_per_trigger).where(is_tracked())
    new = log.select(*EVENT_FIELDS, F.unhex(row_content(log)).alias("content")).dropDuplicates(["content"])

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop("content").persist()
        try:
            rows.where(~has_event_time()).write.mode("overwrite").parquet(f"{root}/rejects/batch={batch_id}")
            funnel = hourly_funnel(with_event_time(rows.where(has_event_time())))
            facts = facts_ops.stamp(facts_ops.enrich(funnel, jobs, keep_idle_jobs=False), load_time)
            loads.append(facts_ops.to_warehouse_types(facts), f"arrivals-{batch_id}")
        finally:
            rows.unpersist()

    query = (new.writeStream.foreachBatch(load).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return loads


def total_facts(loads: Loads, jobs: DataFrame) -> DataFrame:
    """The facts of all loads, one row per key, with each job's company."""
    rows = added_up(loads.facts().select(*FUNNEL_COLUMNS))
    return facts_ops.enrich(rows, jobs, keep_idle_jobs=False)
