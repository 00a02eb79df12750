-- Clicks per publisher and stored bid, with the bid's share of the publisher's clicks.
WITH c AS (
  SELECT coalesce(publisher_id, 0) AS publisher_id, bid, count(*) AS clicks FROM (
    SELECT DISTINCT * FROM log_tracking WHERE custom_track = 'click' AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
  GROUP BY 1, 2
)
SELECT publisher_id, bid, clicks, clicks / sum(clicks) OVER (PARTITION BY publisher_id) AS share FROM c
