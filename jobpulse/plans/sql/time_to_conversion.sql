-- Kaplan-Meier table per publisher: days from a user's first click on a job to the conversion.
WITH events AS (
  SELECT uid, job_id, custom_track, coalesce(publisher_id, 0) AS publisher_id,
         make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4)
                            || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS et
  FROM log_tracking
  WHERE regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND custom_track IN ('click', 'conversion') AND uid IS NOT NULL AND job_id IS NOT NULL
), starts AS (
  SELECT uid, job_id, min(et) AS start, arg_min(publisher_id, (et, publisher_id)) AS publisher_id
  FROM events WHERE custom_track = 'click' GROUP BY uid, job_id
), cases AS (
  SELECT s.*, (SELECT min(et) FROM events e WHERE e.uid = s.uid AND e.job_id = s.job_id AND e.custom_track = 'conversion' AND e.et > s.start) AS done
  FROM starts s
), days AS (
  SELECT publisher_id, done IS NOT NULL AS converts,
         CAST(epoch_us(coalesce(done, (SELECT max(et) FROM events))) - epoch_us(start) AS BIGINT) // 86400000000 AS days
  FROM cases
), counts AS (
  SELECT publisher_id, CAST(days AS INTEGER) AS days, count(*) FILTER (converts) AS converted, count(*) FILTER (NOT converts) AS still_open
  FROM days GROUP BY ALL
), risk AS (
  SELECT *, CAST(sum(converted + still_open) OVER (PARTITION BY publisher_id ORDER BY days DESC) AS BIGINT) AS at_risk FROM counts
)
SELECT publisher_id, days, at_risk, converted, still_open,
       1 - product(1 - converted / at_risk) OVER (PARTITION BY publisher_id ORDER BY days) AS share_converted
FROM risk
