-- Tracked events, clicks and conversions per lower-cased referrer host.
WITH ev AS (
  SELECT DISTINCT * FROM log_tracking WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
), h AS (
  SELECT CASE WHEN strpos(rl, '://') > 0 THEN lower(regexp_extract(rl, '://([^/?#]*)', 1)) END AS host, custom_track
  FROM ev
)
SELECT host, count(*) AS events, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions
FROM h GROUP BY host
