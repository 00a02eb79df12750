-- The ten jobs with most clicks per date, ties by smaller job id.
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL), d AS (
  SELECT dates, job_id, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend
  FROM wh GROUP BY dates, job_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dates ORDER BY clicks DESC, job_id) AS INTEGER) AS rank
  FROM d WHERE clicks > 0
)
SELECT dates, rank, job_id, clicks, spend FROM r WHERE rank <= 10
