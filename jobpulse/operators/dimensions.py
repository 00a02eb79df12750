"""The job and publisher dimensions: typed lookups, id pools and quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.text import INT_TEXT_PATTERN, int_from_text, strip_ws


def job_dimension(jobs: DataFrame) -> DataFrame:
    """Jobs with typed ids: group_id text trimmed and read as an integer (else null)."""
    return jobs.select(F.col("id").alias("job_id"), "company_id", "campaign_id",
                       int_from_text("group_id").alias("group_id"))


def valid_group_ids(jobs: DataFrame) -> DataFrame:
    """Integer group ids carried by jobs, with how many job rows carry each.

    The count is each id's weight in a pool that keeps repeats, as used when
    drawing stand-in events.
    """
    typed = jobs.select(int_from_text("group_id").alias("group_id")).where(F.col("group_id").isNotNull())
    return typed.groupBy("group_id").agg(F.count(F.lit(1)).alias("jobs"))


def distinct_publishers(publishers: DataFrame) -> DataFrame:
    """Distinct publisher ids with the number of dimension rows per id."""
    return publishers.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("publisher_id")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def publisher_current(publishers: DataFrame) -> DataFrame:
    """One current row per publisher: the row with the newest created_at.

    ``max`` of a struct led by created_at picks that row in one aggregate
    (nulls order first, so a dated row always wins over an undated one).
    """
    latest = F.max(F.struct("created_at", "publisher_name", "status")).alias("_cur")
    out = publishers.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("publisher_id")) \
        .agg(latest, F.count(F.lit(1)).alias("versions"))
    return out.select("publisher_id", "_cur.created_at", "_cur.publisher_name", "_cur.status",
                      "versions")


JOB_ISSUES = ["blank_group", "null_group", "non_integer_group", "untrimmed_group",
              "null_company", "null_campaign", "null_title"]


def job_dimension_quality(jobs: DataFrame) -> DataFrame:
    """Counts of seven data-quality issues in the job dimension (one scan)."""
    g = F.col("group_id")
    stripped = strip_ws(g)
    checks = {
        "blank_group": g.isNotNull() & (stripped == ""),
        "null_group": g.isNull(),
        "non_integer_group": g.isNotNull() & (stripped != "") & ~stripped.rlike(INT_TEXT_PATTERN),
        "untrimmed_group": g.isNotNull() & (stripped != g),
        "null_company": F.col("company_id").isNull(),
        "null_campaign": F.col("campaign_id").isNull(),
        "null_title": F.col("title").isNull(),
    }
    sums = jobs.agg(*[F.count(F.when(checks[k], 1)).alias(k) for k in JOB_ISSUES])
    pairs = ", ".join(f"'{k}', `{k}`" for k in JOB_ISSUES)
    return sums.selectExpr(f"stack({len(JOB_ISSUES)}, {pairs}) AS (issue, jobs)")
