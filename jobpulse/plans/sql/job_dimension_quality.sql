-- Seven data-quality issue counts of the job dimension.
WITH j AS (SELECT *, regexp_replace(group_id, '^\s+|\s+$', '', 'g') AS g FROM job),
c AS (
  SELECT count(*) FILTER (WHERE group_id IS NOT NULL AND g = '') AS blank_group,
         count(*) FILTER (WHERE group_id IS NULL) AS null_group,
         count(*) FILTER (WHERE group_id IS NOT NULL AND g <> '' AND NOT regexp_full_match(g, '[+-]?[0-9]+(\.0*)?')) AS non_integer_group,
         count(*) FILTER (WHERE group_id IS NOT NULL AND g <> group_id) AS untrimmed_group,
         count(*) FILTER (WHERE company_id IS NULL) AS null_company,
         count(*) FILTER (WHERE campaign_id IS NULL) AS null_campaign,
         count(*) FILTER (WHERE title IS NULL) AS null_title
  FROM j
)
SELECT 'blank_group' AS issue, blank_group AS jobs FROM c UNION ALL
SELECT 'null_group', null_group FROM c UNION ALL
SELECT 'non_integer_group', non_integer_group FROM c UNION ALL
SELECT 'untrimmed_group', untrimmed_group FROM c UNION ALL
SELECT 'null_company', null_company FROM c UNION ALL
SELECT 'null_campaign', null_campaign FROM c UNION ALL
SELECT 'null_title', null_title FROM c
