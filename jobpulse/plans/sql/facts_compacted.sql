-- One row per fact key (nulls as values): sums, recomputed mean bid, loads merged.
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL), g AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
         max(company_id) AS company_id,
         CAST(sum(disqualified_application) AS BIGINT) AS disqualified_application,
         CAST(sum(qualified_application) AS BIGINT) AS qualified_application,
         CAST(sum(conversion) AS BIGINT) AS conversion,
         CAST(sum(clicks) AS BIGINT) AS clicks,
         sum(spend_hour) AS spend_hour,
         timezone('UTC', max(latest_update_time)) AS latest_update_time,
         max(sources) AS sources,
         count(DISTINCT latest_update_time) AS loads
  FROM wh GROUP BY job_id, dates, hours, publisher_id, campaign_id, group_id
)
SELECT job_id, dates, hours, publisher_id, company_id, campaign_id, group_id,
       disqualified_application, qualified_application, conversion, clicks,
       CASE WHEN clicks <> 0 THEN spend_hour / clicks END AS bid_set, spend_hour,
       latest_update_time, sources, loads
FROM g
