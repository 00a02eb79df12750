-- Spend per campaign hour and the campaign's running total in (date, hour) order.
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL), h AS (
  SELECT campaign_id, dates, hours, CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS hour_spend
  FROM wh GROUP BY campaign_id, dates, hours
)
SELECT campaign_id, dates, hours, hour_spend,
       sum(hour_spend) OVER (PARTITION BY campaign_id ORDER BY dates, hours
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_spend
FROM h
