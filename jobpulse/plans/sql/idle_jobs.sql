-- Jobs whose id is the job_id of no tracked event with an event time.
SELECT id AS job_id, company_id, campaign_id FROM job j
WHERE NOT EXISTS (
  SELECT 1 FROM log_tracking l
  WHERE l.job_id = j.id AND l.custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND regexp_full_match(l.create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
