"""The tracking log from a text export: one JSON object a line, null written out.

That is what stores outside the lake unload without loss: null and empty text
stay apart, and separators, quotes and line breaks inside values are escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from jobpulse.schemas import LOG_COLUMNS, LOG_SCHEMA

UNREAD = "_unread"
LINE_SCHEMA = StructType([*LOG_SCHEMA.fields, StructField(UNREAD, StringType())])


def parsed_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """(line, log, fits): each line's log row, and whether it has exactly the declared columns and types."""
    line = F.col(line_col)
    row = F.from_json(line, LINE_SCHEMA, {"columnNameOfCorruptRecord": UNREAD})
    out = lines.select(line.alias("line"), row.alias("log"))
    return out.withColumn("fits", _fits(F.col("line"), F.col("log")))


def _fits(line: Column, log: Column) -> Column:
    names = F.sort_array(F.json_object_keys(line)) == F.array(*map(F.lit, sorted(LOG_COLUMNS)))
    return F.coalesce(names & log[UNREAD].isNull() & log["create_time"].isNotNull(), F.lit(False))


def log_rows(parsed: DataFrame) -> DataFrame:
    """The log rows of the lines that fit."""
    return parsed.where("fits").select(*[F.col("log")[c].alias(c) for c in LOG_COLUMNS])


def unfit_lines(parsed: DataFrame) -> DataFrame:
    """The lines that do not fit, unchanged."""
    return parsed.where("not fits").select("line")
