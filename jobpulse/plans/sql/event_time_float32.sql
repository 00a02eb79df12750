-- Exact event time against the time after a 32-bit float round trip of epoch seconds.
WITH us AS (
  SELECT create_time,
         ('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4)
          || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000 AS exact_us
  FROM (SELECT DISTINCT create_time FROM log_tracking
        WHERE regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
), f AS (
  SELECT create_time, exact_us,
         1000000 * CAST(trunc(CAST(CAST(exact_us / 1e6 AS FLOAT) AS DOUBLE)) AS BIGINT) AS f32_us
  FROM us
)
SELECT create_time, make_timestamp(exact_us) AS exact_time, make_timestamp(f32_us) AS f32_time,
       (f32_us - exact_us) / 1e6 AS shift_seconds,
       date_trunc('hour', make_timestamp(f32_us)) <> date_trunc('hour', make_timestamp(exact_us)) AS hour_changed
FROM f
