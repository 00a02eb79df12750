-- Clicks per publisher, UTC date and hour against the mean and population sd of the
-- same hour over the seven previous days (missing days as 0); flagged above mean + 3 sd.
WITH c AS (
  SELECT coalesce(publisher_id, 0) AS publisher_id,
         CAST(make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS DATE) AS event_date,
         CAST(hour(make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000)) AS INTEGER) AS event_hour
  FROM (SELECT DISTINCT * FROM log_tracking WHERE custom_track = 'click'
          AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
), h AS (SELECT publisher_id, event_date, event_hour, count(*) AS clicks FROM c GROUP BY ALL),
b AS (
  SELECT a.publisher_id, a.event_date, a.event_hour, a.clicks,
         coalesce(sum(p.clicks), 0) / 7.0 AS baseline_mean,
         coalesce(sum(p.clicks * p.clicks), 0) / 7.0 AS m2
  FROM h a LEFT JOIN h p ON p.publisher_id = a.publisher_id AND p.event_hour = a.event_hour
                        AND p.event_date BETWEEN a.event_date - 7 AND a.event_date - 1
  GROUP BY a.publisher_id, a.event_date, a.event_hour, a.clicks
)
SELECT publisher_id, event_date, event_hour, clicks, CAST(baseline_mean AS DOUBLE) AS baseline_mean,
       sqrt(greatest(m2 - baseline_mean * baseline_mean, 0)) AS baseline_sd,
       clicks > baseline_mean + 3 * sqrt(greatest(m2 - baseline_mean * baseline_mean, 0)) AS flagged
FROM b
