-- Each publisher's share of a day's clicks and its rank that day (ties share a rank).
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL), d AS (
  SELECT dates, publisher_id, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks
  FROM wh GROUP BY dates, publisher_id
)
SELECT dates, publisher_id, clicks,
       CASE WHEN sum(clicks) OVER (PARTITION BY dates) <> 0 THEN clicks / sum(clicks) OVER (PARTITION BY dates) END AS share,
       CAST(rank() OVER (PARTITION BY dates ORDER BY clicks DESC) AS INTEGER) AS rank
FROM d
