WITH first_counts AS (
    SELECT account_id, window_start,
        unnest(['MULTIPLE_WITHDRAWALS', 'MULTIPLE_CITIES', 'REPEATED_FAILED_PIN']) AS reason,
        unnest([count(*), count(DISTINCT city), count(*) FILTER (failed)]) AS old_count
    FROM withdrawals
    WHERE arrived_at < TIMESTAMPTZ '2025-03-05 00:00:00+00'
    GROUP BY account_id, window_start
)
SELECT account_id, reason, window_start, old_count, alert_count AS final_count,
    CASE WHEN old_count IS NULL THEN 'INSERTED' WHEN old_count = alert_count THEN 'KEPT'
        ELSE 'UPDATED' END AS outcome
FROM window_alerts
LEFT JOIN (FROM first_counts WHERE old_count > 3) USING (account_id, reason, window_start)
