WITH moved AS (
    FROM valid_rows WHERE amount > 0 AND isfinite(amount) AND upper(pin_status) = 'SUCCESS'
),
deposits AS (
    SELECT account_id, event_time AS deposit_time, max(amount) AS deposit_amount
    FROM moved
    WHERE upper(transaction_type) = 'DEPOSIT'
    GROUP BY ALL
)
SELECT transaction_id, w.account_id, event_time, amount, deposit_time, deposit_amount
FROM moved w ASOF JOIN deposits d ON w.account_id = d.account_id AND event_time > deposit_time
WHERE upper(transaction_type) = 'WITHDRAWAL' AND event_time <= deposit_time + INTERVAL 1 HOUR
    AND amount >= 0.75 * deposit_amount
