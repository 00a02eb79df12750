-- Users per week of their first tracked event, and how many of them are active in each later week.
WITH w AS (
  SELECT DISTINCT uid, CAST(date_trunc('week', make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000)) AS DATE) AS week
  FROM log_tracking WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND uid IS NOT NULL
    AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
), c AS (SELECT uid, week, min(week) OVER (PARTITION BY uid) AS cohort_week FROM w),
n AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS users FROM c GROUP BY 1, 2)
SELECT cohort_week, weeks_later, users, users / first_value(users) OVER (PARTITION BY cohort_week ORDER BY weeks_later) AS retention FROM n
