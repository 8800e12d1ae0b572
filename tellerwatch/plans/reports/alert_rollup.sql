SELECT grain,
    CASE grain WHEN 'HOUR' THEN date_trunc('hour', alert_time)
        WHEN 'DAY' THEN date_trunc('day', alert_time) END AS period_start,
    if(together, 'ALL', reason) AS reason, count(*) AS alerts, count(DISTINCT account_id) AS accounts
FROM alerts, unnest(['HOUR', 'DAY', 'TOTAL']) grains(grain), unnest([true, false]) ways(together)
GROUP BY 1, 2, 3
