-- Topic records that cannot be ingested, with their first reason.
WITH m AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value, try(decode(value)) AS txt
  FROM tracking_messages
), j AS (
  SELECT *, CASE WHEN coalesce(try(json_valid(txt)), false) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM m
)
SELECT topic, "partition", "offset", "timestamp",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN obj IS NULL THEN 'bad_json'
            WHEN NOT list_has_all(json_keys(obj), ['create_time', 'bid', 'campaign_id', 'custom_track',
                                                   'group_id', 'job_id', 'publisher_id', 'ts']) THEN 'missing_field'
            WHEN json_type(obj, '$.create_time') <> 'VARCHAR' OR json_extract_string(obj, '$.create_time') = '' THEN 'bad_create_time'
       END AS reason
FROM j WHERE reason IS NOT NULL
