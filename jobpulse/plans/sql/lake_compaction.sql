-- Distinct log rows that have an event time, all 29 columns unchanged, plus their UTC event date.
SELECT *, CAST(make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4)
                               || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS DATE) AS event_date
FROM (SELECT DISTINCT * FROM log_tracking
      WHERE regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
