-- Jobs with group_id text trimmed and read as an integer ('12.0' reads 12).
SELECT id AS job_id, company_id, campaign_id,
       CASE WHEN regexp_full_match(regexp_replace(group_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?')
            THEN TRY_CAST(regexp_extract(regexp_replace(group_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+') AS BIGINT) END AS group_id
FROM job
