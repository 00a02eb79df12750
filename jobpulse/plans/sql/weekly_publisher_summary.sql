-- Weekly totals per publisher, weeks starting on Monday.
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL)
SELECT publisher_id, CAST(date_trunc('week', dates) AS DATE) AS week_start,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(conversion), 0) AS BIGINT) AS conversion,
       CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend,
       count(DISTINCT dates) AS active_days
FROM wh GROUP BY 1, 2
