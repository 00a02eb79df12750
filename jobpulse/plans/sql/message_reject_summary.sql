-- Undecodable records per partition and reason, with their offset range.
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
)
SELECT "partition", reject_reason AS reason, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset FROM d WHERE reject_reason IS NOT NULL GROUP BY 1, 2
