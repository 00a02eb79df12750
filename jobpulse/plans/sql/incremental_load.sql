-- The warehouse after one scheduled load: every row kept, plus the facts of log
-- rows with ts >= the cutoff, stamped with the next daily slot after the last load.
WITH c AS (
  SELECT coalesce(strftime(timezone('UTC', max(latest_update_time)), '%Y-%m-%d %H:%M:%S'), '1998-01-01 23:59:59') AS cutoff,
         coalesce(date_trunc('second', timezone('UTC', max(latest_update_time))) + INTERVAL 1 DAY,
                  TIMESTAMP '1998-01-02 00:00:00') AS load_time
  FROM hourly_facts
), rows AS (
  SELECT DISTINCT * FROM log_tracking
  WHERE regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
    AND ts IS NOT NULL AND ts >= (SELECT cutoff FROM c)
), ev AS (
  SELECT *, make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4)
                            || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS et
  FROM rows
), k AS (
  SELECT coalesce(job_id, 0) AS job_id, CAST(et AS DATE) AS dates, CAST(hour(et) AS INTEGER) AS hours,
         coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
         coalesce(group_id, 0) AS group_id, custom_track, bid
  FROM ev
), f AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
         CAST(sum(CASE WHEN custom_track = 'unqualified' THEN 1 END) AS INTEGER) AS disqualified_application,
         CAST(sum(CASE WHEN custom_track = 'qualified' THEN 1 END) AS INTEGER) AS qualified_application,
         CAST(sum(CASE WHEN custom_track = 'conversion' THEN 1 END) AS INTEGER) AS conversion,
         CAST(sum(CASE WHEN custom_track = 'click' THEN 1 END) AS INTEGER) AS clicks,
         CAST(sum(CASE WHEN custom_track = 'click' THEN coalesce(bid, 0) END) AS DOUBLE) AS spend_hour
  FROM k GROUP BY job_id, dates, hours, publisher_id, campaign_id, group_id
)
SELECT job_id, dates, hours, publisher_id, company_id, campaign_id, group_id, disqualified_application, qualified_application, conversion, clicks, bid_set, spend_hour, timezone('UTC', latest_update_time) AS latest_update_time, sources, impressions FROM hourly_facts
UNION ALL
SELECT f.job_id, f.dates, f.hours, f.publisher_id, j.company_id, f.campaign_id, f.group_id,
       f.disqualified_application, f.qualified_application, f.conversion, f.clicks,
       f.spend_hour / f.clicks, f.spend_hour, (SELECT load_time FROM c), 'Cassandra', NULL::VARCHAR
FROM f LEFT JOIN job j ON f.job_id = j.id
UNION ALL
SELECT j.id, NULL::DATE, NULL::INTEGER, NULL::BIGINT, j.company_id, NULL::BIGINT, NULL::BIGINT,
       NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, NULL::DOUBLE, NULL::DOUBLE,
       (SELECT load_time FROM c), 'Cassandra', NULL::VARCHAR
FROM job j WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.job_id = j.id)
