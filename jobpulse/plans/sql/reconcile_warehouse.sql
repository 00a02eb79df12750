-- Hours where warehouse totals (dated rows, exact copies once) and log totals
-- (distinct tracked rows with event time and non-null ts) differ; absent sides as 0.
WITH wh AS (
  SELECT dates, hours,
         CAST(coalesce(sum(clicks), 0) AS BIGINT) AS wh_clicks, CAST(coalesce(sum(conversion), 0) AS BIGINT) AS wh_conversion,
         CAST(coalesce(sum(qualified_application), 0) AS BIGINT) AS wh_qualified,
         CAST(coalesce(sum(disqualified_application), 0) AS BIGINT) AS wh_disqualified,
         CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS wh_spend
  FROM (SELECT DISTINCT * FROM hourly_facts WHERE dates IS NOT NULL) GROUP BY dates, hours
), ev AS (
  SELECT custom_track, bid,
         make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS et
  FROM (SELECT DISTINCT * FROM log_tracking
        WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND ts IS NOT NULL
          AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
), lg AS (
  SELECT CAST(et AS DATE) AS dates, CAST(hour(et) AS INTEGER) AS hours,
         count(*) FILTER (WHERE custom_track = 'click') AS log_clicks,
         count(*) FILTER (WHERE custom_track = 'conversion') AS log_conversion,
         count(*) FILTER (WHERE custom_track = 'qualified') AS log_qualified,
         count(*) FILTER (WHERE custom_track = 'unqualified') AS log_disqualified,
         CAST(coalesce(sum(CASE WHEN custom_track = 'click' THEN coalesce(bid, 0) END), 0) AS DOUBLE) AS log_spend
  FROM ev GROUP BY 1, 2
), j AS (
  SELECT coalesce(wh.dates, lg.dates) AS dates, coalesce(wh.hours, lg.hours) AS hours,
         coalesce(wh_clicks, 0) AS wh_clicks, coalesce(log_clicks, 0) AS log_clicks,
         coalesce(wh_conversion, 0) AS wh_conversion, coalesce(log_conversion, 0) AS log_conversion,
         coalesce(wh_qualified, 0) AS wh_qualified, coalesce(log_qualified, 0) AS log_qualified,
         coalesce(wh_disqualified, 0) AS wh_disqualified, coalesce(log_disqualified, 0) AS log_disqualified,
         coalesce(wh_spend, 0) AS wh_spend, coalesce(log_spend, 0) AS log_spend
  FROM wh FULL JOIN lg ON wh.dates = lg.dates AND wh.hours = lg.hours
)
SELECT * FROM j
WHERE wh_clicks <> log_clicks OR wh_conversion <> log_conversion OR wh_qualified <> log_qualified
   OR wh_disqualified <> log_disqualified OR wh_spend <> log_spend
