-- Job ids of tracked events missing from the job dimension.
WITH ev AS (
  SELECT job_id, make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS et FROM (
    SELECT DISTINCT * FROM log_tracking WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
)
SELECT job_id, count(*) AS events, min(et) AS first_event, max(et) AS last_event
FROM ev WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM job)
GROUP BY job_id
