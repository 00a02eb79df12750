-- Daily spend and activity per company (null company is its own group).
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL)
SELECT company_id, dates, CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(conversion), 0) AS BIGINT) AS conversion,
       count(DISTINCT job_id) AS jobs
FROM wh GROUP BY company_id, dates
