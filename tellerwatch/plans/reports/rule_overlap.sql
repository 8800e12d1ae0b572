SELECT fired AS reasons, count(*) AS account_windows, count(DISTINCT account_id) AS accounts,
    count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT account_id, string_agg(DISTINCT reason, ',' ORDER BY reason) AS fired
    FROM alerts
    GROUP BY account_id, window_start
)
GROUP BY fired
