-- Per UTC event date: lag of the well-formed ts text behind the UUID time (whole seconds).
WITH r AS (
  SELECT DISTINCT * FROM log_tracking
  WHERE regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), e AS (
  SELECT ts, ('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10
             - 12219292800000000 AS us
  FROM r
), l AS (
  SELECT CAST(make_timestamp(us) AS DATE) AS event_date,
         epoch(strptime(ts, '%Y-%m-%d %H:%M:%S'))::BIGINT - CAST(floor(us / 1000000) AS BIGINT) AS lag
  FROM e
)
SELECT event_date, count(*) AS rows, count(*) FILTER (WHERE lag > 60) AS late_rows,
       count(*) FILTER (WHERE lag < 0) AS early_rows, max(lag) AS max_lag_seconds
FROM l GROUP BY event_date
