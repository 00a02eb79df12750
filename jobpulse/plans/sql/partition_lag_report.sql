-- Per topic partition: records, offset range, missing offsets, latest arrival, null values.
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       timezone('UTC', max("timestamp")) AS last_arrival, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM tracking_messages GROUP BY topic, "partition"
