-- Daily clicks, spend and conversions per publisher with cost per click and conversion rate.
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL)
SELECT publisher_id, dates,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend,
       CAST(coalesce(sum(conversion), 0) AS BIGINT) AS conversion,
       CAST(coalesce(sum(qualified_application), 0) AS BIGINT) AS qualified_application,
       CASE WHEN coalesce(sum(clicks), 0) <> 0 THEN coalesce(sum(spend_hour), 0) / sum(clicks) END AS cost_per_click,
       CASE WHEN coalesce(sum(clicks), 0) <> 0 THEN coalesce(sum(conversion), 0) / sum(clicks) END AS conversion_rate
FROM wh GROUP BY publisher_id, dates
