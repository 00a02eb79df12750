-- Sessions per user: ordered by event time, a row starts a session when it is the
-- user's first or follows the previous row by more than 30 minutes.
WITH ev AS (
  SELECT uid, coalesce(job_id, 0) AS job_id, custom_track,
         ('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10
           - 12219292800000000 AS us
  FROM (SELECT DISTINCT * FROM log_tracking
        WHERE uid IS NOT NULL
          AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
), f AS (
  SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 1800000000 THEN 1 ELSE 0 END AS new_session
  FROM ev WINDOW w AS (PARTITION BY uid ORDER BY us)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY uid ORDER BY us, new_session DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT uid, make_timestamp(min(us)) AS session_start, make_timestamp(max(us)) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track IN ('qualified', 'unqualified')) AS applications,
       count(DISTINCT job_id) AS jobs
FROM s GROUP BY uid, sid
