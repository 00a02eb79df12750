-- Cost per conversion and per qualified application per campaign.
WITH wh AS (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL), c AS (
  SELECT campaign_id, CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend,
         CAST(coalesce(sum(conversion), 0) AS BIGINT) AS conversion,
         CAST(coalesce(sum(qualified_application), 0) AS BIGINT) AS qualified_application
  FROM wh GROUP BY campaign_id
)
SELECT *, CASE WHEN conversion <> 0 THEN spend / conversion END AS cost_per_conversion,
       CASE WHEN qualified_application <> 0 THEN spend / qualified_application END AS cost_per_qualified
FROM c
