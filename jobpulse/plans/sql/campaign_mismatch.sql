-- Per job with a campaign: its tracked events with a campaign, and those on another campaign.
WITH ev AS (
  SELECT DISTINCT * FROM log_tracking WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
)
SELECT e.job_id, count(*) AS events, count(*) FILTER (WHERE e.campaign_id <> j.campaign_id) AS mismatched,
       count(*) FILTER (WHERE e.campaign_id <> j.campaign_id) / count(*) AS share
FROM ev e JOIN job j ON e.job_id = j.id
WHERE j.campaign_id IS NOT NULL AND e.campaign_id IS NOT NULL
GROUP BY e.job_id
