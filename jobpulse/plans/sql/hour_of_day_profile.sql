-- Traffic per hour of day with clicks per active day.
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL)
SELECT hours, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(conversion), 0) AS BIGINT) AS conversion,
       CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend,
       count(DISTINCT dates) AS days,
       CAST(coalesce(sum(clicks), 0) AS DOUBLE) / count(DISTINCT dates) AS clicks_per_day
FROM wh GROUP BY hours
