-- Each distinct create_time with its exact UTC time, date, hour and text form.
WITH ids AS (SELECT DISTINCT create_time FROM log_tracking),
ev AS (
  SELECT create_time,
         CASE WHEN regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
              THEN make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4)
                                   || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) END AS event_time
  FROM ids
)
SELECT create_time, event_time, CAST(event_time AS DATE) AS event_date,
       CAST(hour(event_time) AS INTEGER) AS event_hour,
       strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_ts
FROM ev
