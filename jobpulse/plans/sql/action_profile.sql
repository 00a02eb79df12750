-- Each stored action value with its rows, distinct event ids and tracked flag.
SELECT custom_track, count(*) AS rows, count(DISTINCT create_time) AS events,
       coalesce(custom_track IN ('click', 'conversion', 'qualified', 'unqualified'), false) AS tracked
FROM log_tracking GROUP BY custom_track
