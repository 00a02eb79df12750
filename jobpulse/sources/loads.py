"""Facts appended load by load, each exactly once.

A load's rows are written to a folder of their own. Only then is the load
listed in a ledger, and readers take the rows of listed loads alone. A load that
stops on the way therefore stays unseen, and running it again replaces what it
left; a load that is listed already is not written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse.schemas import WAREHOUSE_SCHEMA
from jobpulse.sources.files import read_or_empty

_LOAD = T.StructField("load", T.StringType())


class Loads:
    """The loads kept under one folder: `facts`, with a sub-folder for each load, and `ledger`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def finished(self) -> DataFrame:
        """The names of finished loads, in the column `load`."""
        return read_or_empty(self.spark, f"{self.root}/ledger", T.StructType([_LOAD])).distinct()

    def append(self, facts: DataFrame, load: str) -> bool:
        """Add the facts of a load, unless it is finished already; tells whether it was added.

        `load` names the load in folder names, so it may hold letters, digits, - and _ only.
        """
        if not load.replace("-", "").replace("_", "").isalnum():
            raise ValueError(f"not a name for a load: {load!r}")
        if not self.finished().where(F.col("load") == load).isEmpty():
            return False
        facts.write.mode("overwrite").parquet(f"{self.root}/facts/load={load}")
        self.spark.range(1).select(F.lit(load).alias("load")).coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")
        return True

    def facts(self, load: str | None = None) -> DataFrame:
        """The rows of all finished loads, or of one of them, as the warehouse types them."""
        rows = read_or_empty(self.spark, f"{self.root}/facts", T.StructType([*WAREHOUSE_SCHEMA.fields, _LOAD]))
        if load is not None:
            rows = rows.where(F.col("load") == load)
        return rows.join(self.finished(), "load", "left_semi").drop("load")
