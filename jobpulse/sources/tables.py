"""Readers for the log (lake), topic records, dimensions and warehouse.

Every table is a Parquet dataset by default.  The session's
``spark.jobpulse.tableFormat`` names another file format, such as ``orc``, which
must yield the same columns, and a table can come from another store by its
connector (see ``read_table``).  Scans are lazy, so Catalyst prunes columns and
pushes filters into the file reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from jobpulse.sources.files import is_there
from jobpulse.sources.loads import Loads

FORMAT_KEY = "spark.jobpulse.tableFormat"
SOURCE_KEY = "spark.jobpulse.source"
LOG = "log_tracking"
MESSAGES = "tracking_messages"
JOBS = "job"
PUBLISHERS = "master_publisher"
WAREHOUSE = "hourly_facts"


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of a named table inside a folder of tables."""
    return os.path.join(base_dir, f"{name}.{fmt}")


def table_format(spark: SparkSession) -> str:
    return spark.conf.get(FORMAT_KEY, "parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table from its files in `base_dir`, or from the store that the session's settings name.

    ``spark.jobpulse.source.<table>.format`` names a connector, and every
    ``spark.jobpulse.source.<table>.option.<name>`` is an option of its reader, such
    as ``keyspace`` and ``table``.
    """
    source = f"{SOURCE_KEY}.{name}."
    connector = spark.conf.get(source + "format", None)
    if connector:
        prefix = source + "option."
        options = {k.removeprefix(prefix): v for k, v in spark.conf.getAll.items() if k.startswith(prefix)}
        return spark.read.format(connector).options(**options).load()
    fmt = table_format(spark)
    return spark.read.format(fmt).load(table_path(base_dir, name, fmt))


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, **options) -> DataFrame:
    """Read a JDBC table, or a query when the text starts with SELECT."""
    key = "query" if table_or_query.lstrip().lower().startswith("select") else "dbtable"
    return spark.read.format("jdbc").option("url", url).option(key, table_or_query) \
        .options(**options).load()


class Tables:
    """The five tables of one deployment, read from a folder of files."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def log(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, LOG)

    def messages(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, MESSAGES)

    def jobs(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, JOBS)

    def publishers(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, PUBLISHERS)

    def warehouse(self) -> DataFrame:
        """The warehouse's rows: its own table, and the loads appended since."""
        rows = read_table(self.spark, self.base_dir, WAREHOUSE)
        if not is_there(self.spark, self.loads_path()):
            return rows
        return rows.unionByName(Loads(self.spark, self.loads_path()).facts(), allowMissingColumns=True)

    def loads_path(self) -> str:
        """The folder of scheduled loads that belong to these tables."""
        return os.path.join(self.base_dir, f"{WAREHOUSE}_loads")

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name, table_format(self.spark))
