-- Clicks per job and date with the total over the seven calendar days ending then.
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL), d AS (
  SELECT job_id, dates, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks FROM wh GROUP BY job_id, dates
)
SELECT a.job_id, a.dates, a.clicks, CAST(sum(b.clicks) AS BIGINT) AS clicks_7d
FROM d a JOIN d b ON a.job_id = b.job_id AND b.dates BETWEEN a.dates - 6 AND a.dates
GROUP BY a.job_id, a.dates, a.clicks
