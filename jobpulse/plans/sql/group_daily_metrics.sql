-- Daily funnel totals per job group (null group is its own group).
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL)
SELECT group_id, dates,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(conversion), 0) AS BIGINT) AS conversion,
       CAST(coalesce(sum(qualified_application), 0) AS BIGINT) AS qualified_application,
       CAST(coalesce(sum(disqualified_application), 0) AS BIGINT) AS disqualified_application,
       CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend,
       count(DISTINCT job_id) AS jobs
FROM wh GROUP BY group_id, dates
