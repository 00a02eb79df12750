-- Clicks and spend per publisher and day, and the part within 30 minutes after the same user's click on the same job.
WITH c AS (
  SELECT uid, job_id, coalesce(publisher_id, 0) AS publisher_id, coalesce(bid, 0) AS bid,
         ('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000 AS micros
  FROM (SELECT DISTINCT * FROM log_tracking WHERE custom_track = 'click'
          AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
), r AS (
  SELECT *, uid IS NOT NULL AND job_id IS NOT NULL AND count(*) OVER (
    PARTITION BY uid, job_id ORDER BY micros RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING) > 0 AS again FROM c
)
SELECT publisher_id, CAST(make_timestamp(micros) AS DATE) AS event_date, count(*) AS clicks, CAST(sum(bid) AS BIGINT) AS spend,
       count(*) FILTER (WHERE again) AS repeat_clicks, CAST(coalesce(sum(bid) FILTER (WHERE again), 0) AS BIGINT) AS repeat_spend
FROM r GROUP BY 1, 2
