-- Integer group ids of the job dimension with the number of job rows carrying each.
WITH g AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(group_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?')
              THEN TRY_CAST(regexp_extract(regexp_replace(group_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+') AS BIGINT) END AS group_id
  FROM job
)
SELECT group_id, count(*) AS jobs FROM g WHERE group_id IS NOT NULL GROUP BY group_id
