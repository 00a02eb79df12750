-- Distinct eight-field events of the log as JSON messages, every value a string, nulls as JSON null.
SELECT create_time,
       CAST(json_object('create_time', create_time, 'bid', CAST(bid AS VARCHAR),
                        'campaign_id', CAST(campaign_id AS VARCHAR), 'custom_track', custom_track,
                        'group_id', CAST(group_id AS VARCHAR), 'job_id', CAST(job_id AS VARCHAR),
                        'publisher_id', CAST(publisher_id AS VARCHAR), 'ts', ts) AS VARCHAR) AS value
FROM (SELECT DISTINCT create_time, bid, campaign_id, custom_track, group_id, job_id, publisher_id, ts FROM log_tracking)
