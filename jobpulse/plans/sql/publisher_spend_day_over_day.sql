-- Daily spend per publisher against the same publisher's previous calendar day.
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL), d AS (
  SELECT publisher_id, dates, CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend
  FROM wh GROUP BY publisher_id, dates
)
SELECT a.publisher_id, a.dates, a.spend, b.spend AS prev_spend, a.spend - b.spend AS change
FROM d a LEFT JOIN d b ON a.publisher_id IS NOT DISTINCT FROM b.publisher_id AND b.dates = a.dates - 1
