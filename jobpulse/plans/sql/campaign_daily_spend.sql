-- Daily spend per campaign and its share of the day's spend.
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL), d AS (
  SELECT campaign_id, dates, CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend,
         CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks
  FROM wh GROUP BY campaign_id, dates
)
SELECT campaign_id, dates, spend, clicks,
       CASE WHEN sum(spend) OVER (PARTITION BY dates) <> 0 THEN spend / sum(spend) OVER (PARTITION BY dates) END AS share
FROM d
