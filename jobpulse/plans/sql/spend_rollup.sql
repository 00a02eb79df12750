-- Spend and clicks at four grouping levels with subtotals and a grand total.
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL)
SELECT dates, publisher_id, campaign_id,
       CAST(CASE grouping(dates, publisher_id, campaign_id) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks
FROM wh GROUP BY ROLLUP (dates, publisher_id, campaign_id)
