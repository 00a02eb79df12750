-- Per fact key, the rows with action 'click' (distinct log rows with an event time).
WITH ev AS (
  SELECT *, make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4)
                            || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS et
  FROM (SELECT DISTINCT * FROM log_tracking
        WHERE custom_track = 'click'
          AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
)
SELECT coalesce(job_id, 0) AS job_id, CAST(et AS DATE) AS dates, CAST(hour(et) AS INTEGER) AS hours,
       coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
       coalesce(group_id, 0) AS group_id, count(*) AS clicks, CAST(sum(coalesce(bid, 0)) AS DOUBLE) / count(*) AS bid_set, CAST(sum(coalesce(bid, 0)) AS DOUBLE) AS spend_hour
FROM ev GROUP BY 1, 2, 3, 4, 5, 6
