"""Declared schemas and column lists of the log, topic, dimensions and warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The tracking log's 29 columns: create_time first, the rest alphabetical.
LOG_SCHEMA = T.StructType([
    T.StructField("create_time", T.StringType(), False),
    T.StructField("bid", T.IntegerType()),
    T.StructField("bn", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("cd", T.IntegerType()),
    T.StructField("custom_track", T.StringType()),
    T.StructField("de", T.StringType()),
    T.StructField("dl", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("ed", T.StringType()),
    T.StructField("ev", T.IntegerType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("md", T.StringType()),
    T.StructField("publisher_id", T.LongType()),
    T.StructField("rl", T.StringType()),
    T.StructField("sr", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("tz", T.IntegerType()),
    T.StructField("ua", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("utm_content", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_term", T.StringType()),
    T.StructField("v", T.IntegerType()),
    T.StructField("vp", T.StringType()),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# The eight fields an event message carries, in message order.
EVENT_FIELDS = ["create_time", "bid", "campaign_id", "custom_track",
                "group_id", "job_id", "publisher_id", "ts"]
ID_FIELDS = ["campaign_id", "group_id", "job_id", "publisher_id"]

# Raw topic records, as a Kafka source (or its file stand-in) delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The grain of the hourly facts.
FACT_KEYS = ["job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id"]

# Fact rows as a load produces them (counts as bigint).
FACT_COLUMNS = ["job_id", "dates", "hours", "publisher_id", "company_id", "campaign_id",
                "group_id", "disqualified_application", "qualified_application",
                "conversion", "clicks", "bid_set", "spend_hour", "latest_update_time",
                "sources"]

# The warehouse table as stored: counts are int and impressions is never written.
WAREHOUSE_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("dates", T.DateType()),
    T.StructField("hours", T.IntegerType()),
    T.StructField("publisher_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("disqualified_application", T.IntegerType()),
    T.StructField("qualified_application", T.IntegerType()),
    T.StructField("conversion", T.IntegerType()),
    T.StructField("clicks", T.IntegerType()),
    T.StructField("bid_set", T.DoubleType()),
    T.StructField("spend_hour", T.DoubleType()),
    T.StructField("latest_update_time", T.TimestampType()),
    T.StructField("sources", T.StringType()),
    T.StructField("impressions", T.StringType()),
])
WAREHOUSE_COLUMNS = [f.name for f in WAREHOUSE_SCHEMA.fields]
