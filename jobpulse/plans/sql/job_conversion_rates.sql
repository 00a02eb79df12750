-- Conversion and qualification rates per job.
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL), j AS (
  SELECT job_id, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(conversion), 0) AS BIGINT) AS conversion,
         CAST(coalesce(sum(qualified_application), 0) AS BIGINT) AS qualified_application,
         CAST(coalesce(sum(disqualified_application), 0) AS BIGINT) AS disqualified_application
  FROM wh GROUP BY job_id
)
SELECT *, CASE WHEN clicks <> 0 THEN conversion / clicks END AS conversion_rate,
       CASE WHEN qualified_application + disqualified_application <> 0
            THEN qualified_application / (qualified_application + disqualified_application) END AS qualification_rate
FROM j
