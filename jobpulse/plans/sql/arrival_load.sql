-- Facts of all tracked log rows with an event time, whatever their ts, one row per key.
WITH rows AS (
  SELECT DISTINCT * FROM log_tracking
  WHERE regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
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
         CAST(sum(CASE WHEN custom_track = 'unqualified' THEN 1 END) AS BIGINT) AS disqualified_application,
         CAST(sum(CASE WHEN custom_track = 'qualified' THEN 1 END) AS BIGINT) AS qualified_application,
         CAST(sum(CASE WHEN custom_track = 'conversion' THEN 1 END) AS BIGINT) AS conversion,
         CAST(sum(CASE WHEN custom_track = 'click' THEN 1 END) AS BIGINT) AS clicks,
         CAST(sum(CASE WHEN custom_track = 'click' THEN coalesce(bid, 0) END) AS DOUBLE) AS spend_hour
  FROM k GROUP BY job_id, dates, hours, publisher_id, campaign_id, group_id
)
SELECT f.job_id, f.dates, f.hours, f.publisher_id, j.company_id, f.campaign_id, f.group_id,
       f.disqualified_application, f.qualified_application, f.conversion, f.clicks,
       f.spend_hour / f.clicks AS bid_set, f.spend_hour
FROM f LEFT JOIN job j ON f.job_id = j.id
