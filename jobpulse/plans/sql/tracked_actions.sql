-- Distinct tracked log rows with event time, with null ids and bids read as 0.
WITH ev AS (
  SELECT *, make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4)
                            || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS et
  FROM (SELECT DISTINCT * FROM log_tracking
        WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
          AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
)
SELECT create_time, custom_track, coalesce(bid, 0) AS bid, coalesce(job_id, 0) AS job_id,
       coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
       coalesce(group_id, 0) AS group_id, et AS event_time, CAST(et AS DATE) AS event_date,
       CAST(hour(et) AS INTEGER) AS event_hour
FROM ev
