-- Each conversion goes to the publisher of the same user's latest earlier click on the same job.
WITH e AS (
  SELECT row_number() OVER () AS n, uid, job_id, coalesce(publisher_id, 0) AS publisher_id, custom_track,
         ('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000 AS micros
  FROM (SELECT DISTINCT * FROM log_tracking WHERE custom_track IN ('click', 'conversion')
          AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
), credited AS (
  SELECT v.n, any_value(v.publisher_id) AS own, any_value(v.micros) AS micros, max(c.micros) AS clicked,
         arg_max(c.publisher_id, (c.micros, -c.publisher_id)) AS publisher_id
  FROM e v LEFT JOIN e c ON c.custom_track = 'click' AND c.uid = v.uid AND c.job_id = v.job_id AND c.micros < v.micros
  WHERE v.custom_track = 'conversion' GROUP BY v.n
)
SELECT publisher_id, CAST(sum(own) AS BIGINT) AS own_conversions, CAST(sum(credited) AS BIGINT) AS credited_conversions,
       avg(waited) / 3.6e9 AS mean_hours_to_convert
FROM (SELECT own AS publisher_id, 1 AS own, 0 AS credited, NULL AS waited FROM credited
      UNION ALL SELECT publisher_id, 0, 1, micros - clicked FROM credited)
GROUP BY publisher_id
