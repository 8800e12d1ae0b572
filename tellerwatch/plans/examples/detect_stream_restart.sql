WITH runs AS (
    SELECT *, if(event_time < TIMESTAMP '2025-03-06 12:02:30', 1, 2) AS run FROM topic_withdrawals
),
first_counts AS (
    SELECT account_id, window_start,
        unnest(['MULTIPLE_WITHDRAWALS', 'MULTIPLE_CITIES', 'REPEATED_FAILED_PIN']) AS reason,
        unnest([count(*), count(DISTINCT city), count(*) FILTER (failed)]) AS first_count
    FROM runs
    WHERE run = 1
    GROUP BY account_id, window_start
)
SELECT account_id, 'HIGH_VALUE_WITHDRAWAL' AS reason, event_time AS alert_time, amount AS measure,
    run AS first_run
FROM runs WHERE high
UNION ALL
SELECT account_id, reason, window_start, alert_count, if(first_count > 3, 1, 2)
FROM topic_window_alerts LEFT JOIN first_counts USING (account_id, window_start, reason)
