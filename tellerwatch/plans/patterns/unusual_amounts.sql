SELECT transaction_id, account_id, event_time, amount, count(*) OVER history AS history_count,
    avg(amount) OVER history AS history_mean,
    (amount - history_mean) / stddev_samp(amount) OVER history AS z_score
FROM withdrawals
WHERE amount > 0 AND isfinite(amount)
WINDOW history AS (
    PARTITION BY account_id ORDER BY epoch_us(event_time)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY history_count >= 5 AND min(amount) OVER history < max(amount) OVER history AND z_score > 3
