-- Final hourly funnel facts over the latest version of each valid event.
WITH m AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value, try(decode(value)) AS txt
  FROM tracking_messages
), j AS (
  SELECT *, CASE WHEN coalesce(try(json_valid(txt)), false) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM m
), r AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN obj IS NULL THEN 'bad_json'
              WHEN NOT list_has_all(json_keys(obj), ['create_time', 'bid', 'campaign_id', 'custom_track',
                                                     'group_id', 'job_id', 'publisher_id', 'ts']) THEN 'missing_field'
              WHEN json_type(obj, '$.create_time') <> 'VARCHAR' OR json_extract_string(obj, '$.create_time') = '' THEN 'bad_create_time'
         END AS reject_reason
  FROM j
), d AS (
  SELECT topic, "partition", "offset", "timestamp", reject_reason,
         CASE WHEN reject_reason IS NULL THEN json_extract_string(obj, '$.create_time') END AS create_time,
         CASE WHEN reject_reason IS NULL AND regexp_full_match(regexp_replace(json_extract_string(obj, '$.bid'), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?')
              THEN TRY_CAST(regexp_extract(regexp_replace(json_extract_string(obj, '$.bid'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+') AS INTEGER) END AS bid,
         CASE WHEN reject_reason IS NULL AND regexp_full_match(regexp_replace(json_extract_string(obj, '$.campaign_id'), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?')
              THEN TRY_CAST(regexp_extract(regexp_replace(json_extract_string(obj, '$.campaign_id'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+') AS BIGINT) END AS campaign_id,
         CASE WHEN reject_reason IS NULL THEN json_extract_string(obj, '$.custom_track') END AS custom_track,
         CASE WHEN reject_reason IS NULL AND regexp_full_match(regexp_replace(json_extract_string(obj, '$.group_id'), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?')
              THEN TRY_CAST(regexp_extract(regexp_replace(json_extract_string(obj, '$.group_id'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+') AS BIGINT) END AS group_id,
         CASE WHEN reject_reason IS NULL AND regexp_full_match(regexp_replace(json_extract_string(obj, '$.job_id'), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?')
              THEN TRY_CAST(regexp_extract(regexp_replace(json_extract_string(obj, '$.job_id'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+') AS BIGINT) END AS job_id,
         CASE WHEN reject_reason IS NULL AND regexp_full_match(regexp_replace(json_extract_string(obj, '$.publisher_id'), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?')
              THEN TRY_CAST(regexp_extract(regexp_replace(json_extract_string(obj, '$.publisher_id'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+') AS BIGINT) END AS publisher_id,
         CASE WHEN reject_reason IS NULL THEN json_extract_string(obj, '$.ts') END AS ts
  FROM r
), latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY create_time ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM d WHERE reject_reason IS NULL)
  WHERE rn = 1
), k AS (
  SELECT coalesce(job_id, 0) AS job_id, CAST(make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS DATE) AS dates, CAST(hour(make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000)) AS INTEGER) AS hours,
         coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
         coalesce(group_id, 0) AS group_id, custom_track, bid
  FROM latest WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
), f AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
         CAST(sum(CASE WHEN custom_track = 'unqualified' THEN 1 END) AS BIGINT) AS disqualified_application,
         CAST(sum(CASE WHEN custom_track = 'qualified' THEN 1 END) AS BIGINT) AS qualified_application,
         CAST(sum(CASE WHEN custom_track = 'conversion' THEN 1 END) AS BIGINT) AS conversion,
         CAST(sum(CASE WHEN custom_track = 'click' THEN 1 END) AS BIGINT) AS clicks,
         CAST(sum(CASE WHEN custom_track = 'click' THEN coalesce(bid, 0) END) AS DOUBLE) AS spend_hour
  FROM k GROUP BY ALL
)
SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, disqualified_application,
       qualified_application, conversion, clicks, spend_hour / clicks AS bid_set, spend_hour
FROM f
