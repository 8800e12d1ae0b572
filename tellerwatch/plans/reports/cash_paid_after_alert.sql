WITH fired AS (
    SELECT account_id, window_start,
        unnest(['MULTIPLE_WITHDRAWALS', 'REPEATED_FAILED_PIN']) AS reason,
        unnest([min(event_time, 4)[4], (min(event_time, 4) FILTER (failed))[4]]) AS fired_at
    FROM withdrawals
    GROUP BY account_id, window_start
),
judged AS (
    SELECT *, event_time > fired_at AND upper(pin_status) = 'SUCCESS'
        AND amount > 0 AND isfinite(amount) AS paid
    FROM fired JOIN withdrawals USING (account_id, window_start)
    WHERE fired_at IS NOT NULL
)
SELECT account_id, reason, window_start, fired_at, count(*) FILTER (paid) AS paid_count,
    coalesce(sum(amount) FILTER (paid), 0) AS paid_amount
FROM judged
GROUP BY ALL
