-- The warehouse after replaying the missed daily loads: one run per daily slot
-- after the last load, through the first slot after the newest ts; run i reads
-- log rows with cutoff_i <= ts < slot_i, where cutoff_1 comes from the warehouse
-- and cutoff_i is the larger of it and slot_(i-1).
WITH c AS (
  SELECT strftime(timezone('UTC', max(latest_update_time)), '%Y-%m-%d %H:%M:%S') AS cutoff,
         date_trunc('second', timezone('UTC', max(latest_update_time))) + INTERVAL 1 DAY AS first_slot
  FROM hourly_facts
), newest AS (
  SELECT strptime(max(ts), '%Y-%m-%d %H:%M:%S') AS until FROM log_tracking
  WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), slots AS (
  SELECT unnest(generate_series((SELECT first_slot FROM c), (SELECT until FROM newest) + INTERVAL 1 DAY,
                                INTERVAL 1 DAY)) AS slot
), kept AS (
  SELECT slot FROM slots WHERE slot = (SELECT first_slot FROM c) OR slot - INTERVAL 1 DAY <= (SELECT until FROM newest)
), runs AS (
  SELECT row_number() OVER (ORDER BY slot) AS run, slot AS load_time,
         strftime(slot, '%Y-%m-%d %H:%M:%S') AS until,
         greatest((SELECT cutoff FROM c),
                  coalesce(strftime(lag(slot) OVER (ORDER BY slot), '%Y-%m-%d %H:%M:%S'), '')) AS cutoff
  FROM kept
), rows AS (
  SELECT DISTINCT * FROM log_tracking
  WHERE regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
    AND ts IS NOT NULL
), ev AS (
  SELECT r.run, l.*, make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4)
                            || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS et
  FROM rows l JOIN runs r ON l.ts >= r.cutoff AND l.ts < r.until
), k AS (
  SELECT run, coalesce(job_id, 0) AS job_id, CAST(et AS DATE) AS dates, CAST(hour(et) AS INTEGER) AS hours,
         coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
         coalesce(group_id, 0) AS group_id, custom_track, bid
  FROM ev
), f AS (
  SELECT run, job_id, dates, hours, publisher_id, campaign_id, group_id,
         CAST(sum(CASE WHEN custom_track = 'unqualified' THEN 1 END) AS INTEGER) AS disqualified_application,
         CAST(sum(CASE WHEN custom_track = 'qualified' THEN 1 END) AS INTEGER) AS qualified_application,
         CAST(sum(CASE WHEN custom_track = 'conversion' THEN 1 END) AS INTEGER) AS conversion,
         CAST(sum(CASE WHEN custom_track = 'click' THEN 1 END) AS INTEGER) AS clicks,
         CAST(sum(CASE WHEN custom_track = 'click' THEN coalesce(bid, 0) END) AS DOUBLE) AS spend_hour
  FROM k GROUP BY ALL
)
SELECT job_id, dates, hours, publisher_id, company_id, campaign_id, group_id, disqualified_application, qualified_application, conversion, clicks, bid_set, spend_hour, timezone('UTC', latest_update_time) AS latest_update_time, sources, impressions FROM hourly_facts
UNION ALL
SELECT f.job_id, f.dates, f.hours, f.publisher_id, j.company_id, f.campaign_id, f.group_id,
       f.disqualified_application, f.qualified_application, f.conversion, f.clicks,
       f.spend_hour / f.clicks, f.spend_hour, r.load_time, 'Cassandra', NULL::VARCHAR
FROM f JOIN runs r USING (run) LEFT JOIN job j ON f.job_id = j.id
UNION ALL
SELECT j.id, NULL::DATE, NULL::INTEGER, NULL::BIGINT, j.company_id, NULL::BIGINT, NULL::BIGINT,
       NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, NULL::DOUBLE, NULL::DOUBLE,
       r.load_time, 'Cassandra', NULL::VARCHAR
FROM job j CROSS JOIN runs r WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.job_id = j.id AND f.run = r.run)
