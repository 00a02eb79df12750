"""The tracking log as a store that a stream keeps up to date.

Events lie in parts: one per UTC date of the event and hash bucket of its id
(``create_time``). Every version of an event belongs to the same part, so a
micro-batch reads, merges and rewrites only the parts that it brings events for,
and the derived tables are recomputed for those parts alone. What a batch costs
follows from its own events, not from the size of the log or the number of
batches before it.

The merged parts are first written aside and marked complete; then they replace
the old ones. A batch that stops on the way is run again by the stream: it takes
the complete merge if there is one, else it merges anew. A record that is merged
twice changes nothing, as the latest version of each event wins.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse.operators.messages import decode, latest_per_event
from jobpulse.operators.stream_views import added_up, as_log_rows
from jobpulse.operators.tracking import with_event_time
from jobpulse.schemas import LOG_COLUMNS, LOG_SCHEMA, MESSAGE_SCHEMA
from jobpulse.sources.files import read_or_empty, remove_folder

EVENTS = "events"
QUARANTINE = "quarantine"
MARKER = "_part_marker"
PARTS = ["event_date", "bucket"]
#: Setting for the number of buckets of a date, fixed once a store holds events. A part should hold up to about 1 GB.
BUCKETS_KEY = "spark.jobpulse.logBuckets"
DEFAULT_BUCKETS = 4

_ARRIVAL = T.StructType([T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()),
                         T.StructField("offset", T.LongType())])
EVENT_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("arrival", _ARRIVAL),
                             T.StructField("event_date", T.DateType()), T.StructField("bucket", T.IntegerType())])
_DONE = T.StructType([T.StructField("id", T.LongType())])

# A derived table: (name, function from events to rows of counts and sums per `by` columns, event_date and others).
Derivation = tuple[str, Callable[..., DataFrame]]


def _replace_parts(df: DataFrame, path: str, cols: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def _within(parts: list[Row]) -> Column:
    """Rows of the given parts, as a condition that prunes folders."""
    buckets: dict = {}
    for date, bucket in parts:
        buckets.setdefault(date, []).append(bucket)
    tests = [F.col("event_date").eqNullSafe(F.lit(date)) & F.col("bucket").isin(found) for date, found in buckets.items()]
    return reduce(Column.__or__, tests, F.lit(False))


class EventStore:
    """The log's events, set-aside records and derived tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, derived: list[Derivation] = ()):
        self.spark = spark
        self.root = root
        self.derived = dict(derived)
        self.buckets = int(spark.conf.get(BUCKETS_KEY, str(DEFAULT_BUCKETS)))

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def events(self) -> DataFrame:
        """All events: the log's columns, the arrival of streamed ones, and the part."""
        return read_or_empty(self.spark, self.path(EVENTS), EVENT_SCHEMA)

    def log(self) -> DataFrame:
        """The tracking log as it stands."""
        return self.events().select(*LOG_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Records that could not be decoded."""
        return read_or_empty(self.spark, self.path(QUARANTINE), self._bad(self._decoded(self._nothing(), 0)).schema)

    def table(self, name: str) -> DataFrame:
        """A derived table, its parts added up."""
        empty = self._derive(name, self.events().limit(0))
        rows = read_or_empty(self.spark, self.path(name), empty.schema).where(~F.col(MARKER)).drop(MARKER)
        return added_up(rows.drop("bucket"))

    def _nothing(self) -> DataFrame:
        return self.spark.createDataFrame([], MESSAGE_SCHEMA)

    @staticmethod
    def _decoded(batch: DataFrame, batch_id: int) -> DataFrame:
        return decode(batch, keep=("topic", "partition", "offset", "timestamp")).withColumn("batch_id", F.lit(batch_id).cast("long"))

    @staticmethod
    def _bad(decoded: DataFrame) -> DataFrame:
        return decoded.where(F.col("reject_reason").isNotNull()) \
            .select("topic", "partition", "offset", "timestamp", "reject_reason", "batch_id")

    def _in_parts(self, rows: DataFrame) -> DataFrame:
        """Log rows (with `arrival`) and the part that each belongs to."""
        dated = with_event_time(rows).withColumn("bucket", F.pmod(F.xxhash64("create_time"), F.lit(self.buckets)).cast("int"))
        return dated.select(*EVENT_SCHEMA.names)

    def _derive(self, name: str, events: DataFrame) -> DataFrame:
        timed = with_event_time(events.drop("event_date"))
        return self.derived[name](timed, by=("bucket",)).withColumn(MARKER, F.lit(False))

    def import_log(self, log: DataFrame) -> None:
        """Take over the rows of an existing log, once; later calls change nothing."""
        if not read_or_empty(self.spark, self.path("imported"), _DONE).isEmpty():
            return
        rows = self._in_parts(log.withColumn("arrival", F.lit(None).cast(_ARRIVAL)))
        rows.hint("rebalance", *PARTS).write.mode("overwrite").partitionBy(*PARTS).parquet(self.path(EVENTS))
        self._mark_done("imported")

    def _mark_done(self, name: str) -> None:
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(self.path(name))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body: set bad records aside, merge the others into their parts, refresh what derives from these."""
        aside = f"merge-{batch_id}"
        if read_or_empty(self.spark, self.path(f"{aside}/done"), _DONE).isEmpty():
            decoded = self._decoded(batch, batch_id).persist()
            try:
                _replace_parts(self._bad(decoded), self.path(QUARANTINE), ["batch_id"])
                newest = latest_per_event(decoded.where(F.col("reject_reason").isNull()))
                rows = as_log_rows(newest, F.struct("timestamp", "partition", "offset").cast(_ARRIVAL).alias("arrival"))
                self._merged(self._in_parts(rows)).write.mode("overwrite").partitionBy(*PARTS).parquet(self.path(f"{aside}/events"))
                self._mark_done(f"{aside}/done")
            finally:
                decoded.unpersist()
        merged = read_or_empty(self.spark, self.path(f"{aside}/events"), EVENT_SCHEMA)
        _replace_parts(merged, self.path(EVENTS), PARTS)
        for name in self.derived:
            rows = self._derive(name, merged)
            # A marker in each part: one without rows any more (an event came again with another action) is replaced as well.
            markers = merged.select(*PARTS).distinct().select(
                *[(F.col(c) if c in PARTS else F.lit(None).cast(t)).alias(c) for c, t in rows.dtypes if c != MARKER], F.lit(True).alias(MARKER))
            _replace_parts(rows.unionByName(markers).hint("rebalance", *PARTS), self.path(name), PARTS)
        remove_folder(self.spark, self.path(aside))

    def _merged(self, new: DataFrame) -> DataFrame:
        """The parts that `new` events belong to, after taking them in.

        An event's latest arrival replaces all its rows of the log; rows of other
        events stay as they are.
        """
        parts = new.select(*PARTS).distinct().collect()  # at most the folders of the table
        held = self.events().where(_within(parts))
        ids = new.select("create_time")
        rivals = held.where(F.col("arrival").isNotNull()).join(ids, "create_time", "left_semi")
        latest = new.unionByName(rivals).groupBy("create_time").agg(F.max_by(F.struct(*new.columns), "arrival").alias("event")).select("event.*")
        return held.join(ids, "create_time", "left_anti").unionByName(latest).hint("rebalance", *PARTS)

    def run(self, source: DataFrame, checkpoint: str | None = None,
            available_now: bool = True, processing_time: str | None = None):
        """Start the stream; with ``available_now`` run until the source is drained."""
        writer = (source.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint or self.path("_checkpoint")))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query
