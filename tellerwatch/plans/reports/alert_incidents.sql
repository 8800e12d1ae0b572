WITH starts AS (
    SELECT DISTINCT account_id, window_start AS incident_start
    FROM alerts a
    WHERE NOT EXISTS (
        FROM alerts b
        WHERE b.account_id = a.account_id AND b.window_start = a.window_start - INTERVAL 5 MINUTE
    )
)
SELECT a.account_id, incident_start, max(window_start) + INTERVAL 5 MINUTE AS incident_end,
    count(DISTINCT window_start) AS window_count, count(*) AS alerts,
    string_agg(DISTINCT reason, ',' ORDER BY reason) AS reasons
FROM alerts a ASOF JOIN starts s ON a.account_id = s.account_id AND window_start >= incident_start
GROUP BY 1, 2
