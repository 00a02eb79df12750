"""Writers: topic messages and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_topic_files(messages: DataFrame, path: str) -> None:
    """Append messages (key null, value as UTF-8 bytes) as Parquet topic files."""
    out = messages.selectExpr("CAST(NULL AS BINARY) AS key", "CAST(value AS BINARY) AS value")
    out.write.mode("append").parquet(path)


def write_topic_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, **options) -> None:
    """Publish messages to Kafka, unkeyed (needs the Kafka connector on the classpath)."""
    (messages.selectExpr("CAST(value AS STRING) AS value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
     .options(**options).save())


def append_jdbc(df: DataFrame, url: str, table: str, **options) -> None:
    """Append rows to a JDBC table (the driver jar must be on the classpath)."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).options(**options) \
        .mode("append").save()
