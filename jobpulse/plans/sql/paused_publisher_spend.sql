-- Clicks and spend per publisher and day, by the publisher rows in force at each click.
WITH clicks AS (
  SELECT coalesce(publisher_id, 0) AS publisher_id, coalesce(bid, 0) AS bid,
         make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4)
                            || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS et
  FROM (SELECT DISTINCT * FROM log_tracking)
  WHERE regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND custom_track = 'click'
), states AS (
  SELECT c.*, (SELECT max(created_at) FROM master_publisher p WHERE p.id = c.publisher_id AND p.created_at <= c.et) AS since
  FROM clicks c
), judged AS (
  SELECT *, since IS NULL AS unlisted,
         (publisher_id, since) IN (SELECT (id, created_at) FROM master_publisher WHERE status = 'paused' AND created_at IS NOT NULL) AND since IS NOT NULL AS paused
  FROM states
)
SELECT publisher_id, CAST(et AS DATE) AS event_date, count(*) AS clicks, CAST(sum(bid) AS BIGINT) AS spend,
       count(*) FILTER (paused) AS paused_clicks, CAST(coalesce(sum(bid) FILTER (paused), 0) AS BIGINT) AS paused_spend,
       count(*) FILTER (unlisted) AS unlisted_clicks, CAST(coalesce(sum(bid) FILTER (unlisted), 0) AS BIGINT) AS unlisted_spend
FROM judged GROUP BY ALL
