-- Per event date: distinct users, those whose first event date is that date, and the rest.
WITH ud AS (
  SELECT DISTINCT uid, CAST(make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS DATE) AS event_date FROM (
    SELECT DISTINCT * FROM log_tracking
    WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') AND uid IS NOT NULL)
), f AS (SELECT uid, min(event_date) AS first_date FROM ud GROUP BY uid)
SELECT event_date, count(*) AS users, count(*) FILTER (WHERE event_date = first_date) AS new_users,
       count(*) - count(*) FILTER (WHERE event_date = first_date) AS returning
FROM ud JOIN f USING (uid) GROUP BY event_date
