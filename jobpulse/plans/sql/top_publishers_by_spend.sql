-- The twenty publishers with the highest total spend, ties by smaller id.
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL), p AS (
  SELECT publisher_id, CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend,
         CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks
  FROM wh WHERE publisher_id IS NOT NULL GROUP BY publisher_id
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, publisher_id) AS INTEGER) AS rank, publisher_id, spend, clicks
FROM p ORDER BY spend DESC, publisher_id LIMIT 20
