-- The newest load time in the warehouse and the cutoff text derived from it.
SELECT timezone('UTC', max(latest_update_time)) AS max_update_time,
       coalesce(strftime(timezone('UTC', max(latest_update_time)), '%Y-%m-%d %H:%M:%S'),
                '1998-01-01 23:59:59') AS cutoff
FROM hourly_facts
