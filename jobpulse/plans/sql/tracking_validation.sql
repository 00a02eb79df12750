-- Log rows failing validation, with the first failing check (repeats kept).
WITH r AS (
  SELECT create_time, ts, custom_track,
         CASE WHEN NOT coalesce(regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'bad_create_time'
              WHEN ts IS NULL OR trim(ts) = '' THEN 'missing_ts'
              WHEN NOT (regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                        AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'bad_ts'
              WHEN custom_track IS NULL OR custom_track NOT IN ('click', 'conversion', 'qualified', 'unqualified') THEN 'unknown_action'
         END AS reason
  FROM log_tracking
)
SELECT * FROM r WHERE reason IS NOT NULL
