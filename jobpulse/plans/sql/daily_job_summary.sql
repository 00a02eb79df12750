-- Daily totals per job from dated warehouse rows, exact copies once.
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL)
SELECT job_id, dates,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(conversion), 0) AS BIGINT) AS conversion,
       CAST(coalesce(sum(qualified_application), 0) AS BIGINT) AS qualified_application,
       CAST(coalesce(sum(disqualified_application), 0) AS BIGINT) AS disqualified_application,
       CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend,
       CASE WHEN coalesce(sum(clicks), 0) <> 0 THEN coalesce(sum(spend_hour), 0) / sum(clicks) END AS cost_per_click
FROM wh GROUP BY job_id, dates
