WITH running AS (
    SELECT account_id, event_time::DATE AS txn_date, event_time,
        amount::VARCHAR::DECIMAL(18, 2) AS paid,
        sum(paid) OVER (PARTITION BY account_id, txn_date ORDER BY event_time) AS so_far
    FROM withdrawals
    WHERE upper(pin_status) = 'SUCCESS' AND amount > 0 AND amount <= 50000 AND isfinite(amount)
)
SELECT account_id, txn_date, count(*) AS withdrawal_count, sum(paid)::DOUBLE AS total_amount,
    min(event_time) FILTER (so_far > 50000) AS crossed_at
FROM running
GROUP BY ALL
HAVING sum(paid) > 50000
