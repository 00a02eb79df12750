"""Topic records: decoding, rejects, latest version per event, and encoding.

A record's value is UTF-8 JSON of one object with eight fields.  Producers send
every value as a string, but records in the wild also carry unquoted numbers,
JSON nulls, the texts 'None' and 'nan', ids such as '12.0', extra fields,
truncated JSON and null values.  Decoding classifies each record with the first
problem found and types the fields of the valid ones; everything runs as JVM
expressions over the binary value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse.functions.text import int_from_text
from jobpulse.schemas import EVENT_FIELDS, ID_FIELDS

_RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS])
DECODED_COLUMNS = ["create_time", "bid", "campaign_id", "custom_track", "group_id", "job_id",
                   "publisher_id", "ts"]


def _text(value: Column) -> Column:
    """The value as UTF-8 text, null when the bytes are not valid UTF-8."""
    s = value.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def reject_reason(value: Column, text: Column, keys: Column) -> Column:
    """First problem of a record, null for a valid one."""
    fields = F.array(*[F.lit(f) for f in EVENT_FIELDS])
    has_all = F.size(F.array_except(fields, F.coalesce(keys, F.array().cast("array<string>")))) == 0
    # The field's text from the parsed struct; only when it is a non-empty text is
    # the JSON type checked (a number or object would also read as text).
    ct = F.col("_raw.create_time")
    ct_type = F.expr("schema_of_variant(variant_get(try_parse_json(_msg_text), '$.create_time'))")
    return (F.when(value.isNull(), "null_value")
            .when(text.isNull() | keys.isNull(), "bad_json")
            .when(~has_all, "missing_field")
            .when(ct.isNull() | (ct == "") | (ct_type != "STRING"), "bad_create_time"))


def decode(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per record: ``keep`` columns, the eight typed fields, reject_reason.

    Ids and bid are the trimmed text read as integers ('12.0' reads 12; 'None',
    'nan' and other text read null); custom_track and ts are the text as sent,
    numbers as their JSON text.  Rejected records have null fields.
    """
    staged = messages.withColumn("_msg_text", _text(F.col("value")))
    # The JSON readers stop after the first value and accept single quotes. Only
    # text that is still JSON inside an array and inside an object is one value.
    one_value = F.try_parse_json(F.concat(F.lit("["), "_msg_text", F.lit("]"))).isNotNull() \
        & F.try_parse_json(F.concat(F.lit('{"v":'), "_msg_text", F.lit("}"))).isNotNull()
    staged = staged.withColumns({
        "_keys": F.when(one_value, F.json_object_keys("_msg_text")),
        "_raw": F.from_json("_msg_text", _RAW_SCHEMA),
    })
    staged = staged.withColumn(
        "reject_reason", reject_reason(F.col("value"), F.col("_msg_text"), F.col("_keys")))
    ok = F.col("reject_reason").isNull()
    typed = {
        "create_time": F.col("_raw.create_time"),
        "bid": int_from_text(F.col("_raw.bid"), "int"),
        "custom_track": F.col("_raw.custom_track"),
        "ts": F.col("_raw.ts"),
        **{f: int_from_text(F.col(f"_raw.{f}"), "bigint") for f in ID_FIELDS},
    }
    return staged.select(*keep, *[F.when(ok, typed[c]).alias(c) for c in DECODED_COLUMNS],
                         "reject_reason")


def valid_events(messages: DataFrame) -> DataFrame:
    """Decoded valid records with their delivery coordinates."""
    dec = decode(messages, keep=("topic", "partition", "offset", "timestamp"))
    return dec.where(F.col("reject_reason").isNull()).drop("reject_reason")


def latest_per_event(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per create_time: the version latest by timestamp, partition, offset.

    ``max`` over a struct led by the delivery order is an ordinary aggregate,
    so a much-replayed event is reduced map-side before the shuffle.
    """
    payload = [c for c in DECODED_COLUMNS if c != "create_time"]
    order = ["timestamp", "partition", "offset"]
    best = F.max(F.struct(*order, *payload, *extra)).alias("_v")
    out = events.groupBy("create_time").agg(best)
    return out.select("create_time", *[F.col(f"_v.{c}").alias(c) for c in order + payload + list(extra)])


def dedupe_events(messages: DataFrame) -> DataFrame:
    """The latest valid version of each event with its partition and offset."""
    latest = latest_per_event(valid_events(messages))
    return latest.select(*DECODED_COLUMNS, "partition", "offset")


def reject_summary(messages: DataFrame) -> DataFrame:
    """Records that cannot be ingested, per partition and reason."""
    dec = decode(messages).where(F.col("reject_reason").isNotNull())
    return dec.groupBy("partition", F.col("reject_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def partition_lag(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, gaps, latest arrival, null values."""
    out = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.max("timestamp").alias("last_arrival"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))
    gaps = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return out.select("topic", "partition", "records", "first_offset", "last_offset",
                      gaps.alias("missing_offsets"), "last_arrival", "null_values")


def encode(events: DataFrame) -> DataFrame:
    """Messages for the topic: create_time and a JSON value, every value a string.

    A null field is written as JSON null (not omitted), so a decoder finds all
    eight fields.
    """
    fields = [F.col(c).cast("string").alias(c) for c in EVENT_FIELDS]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return events.select("create_time", value.alias("value"))
