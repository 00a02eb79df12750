-- First and last event time, events and active days per job (null job reads 0).
WITH ev AS (
  SELECT coalesce(job_id, 0) AS job_id, make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS et FROM (
    SELECT DISTINCT * FROM log_tracking WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
)
SELECT job_id, min(et) AS first_event, max(et) AS last_event, count(*) AS events,
       count(DISTINCT CAST(et AS DATE)) AS active_days
FROM ev GROUP BY job_id
