-- All funnel metrics per key through SQL over tracked events (four aggregates, full joins).
WITH ev AS (
  SELECT coalesce(job_id, 0) AS job_id,
         CAST(make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4)
              || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS DATE) AS dates,
         CAST(hour(make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4)
              || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000)) AS INTEGER) AS hours,
         coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
         coalesce(group_id, 0) AS group_id, custom_track, coalesce(bid, 0) AS bid
  FROM (SELECT DISTINCT * FROM log_tracking
        WHERE regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
), c AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, count(*) AS clicks,
         CAST(sum(bid) AS DOUBLE) AS spend_hour
  FROM ev WHERE custom_track = 'click' GROUP BY ALL
), v AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, count(*) AS conversion
  FROM ev WHERE custom_track = 'conversion' GROUP BY ALL
), q AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, count(*) AS qualified_application
  FROM ev WHERE custom_track = 'qualified' GROUP BY ALL
), u AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, count(*) AS disqualified_application
  FROM ev WHERE custom_track = 'unqualified' GROUP BY ALL
)
SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
       CAST(disqualified_application AS BIGINT) AS disqualified_application,
       CAST(qualified_application AS BIGINT) AS qualified_application,
       CAST(conversion AS BIGINT) AS conversion, CAST(clicks AS BIGINT) AS clicks,
       spend_hour / clicks AS bid_set, spend_hour
FROM c FULL JOIN v USING (job_id, dates, hours, publisher_id, campaign_id, group_id)
       FULL JOIN q USING (job_id, dates, hours, publisher_id, campaign_id, group_id)
       FULL JOIN u USING (job_id, dates, hours, publisher_id, campaign_id, group_id)
