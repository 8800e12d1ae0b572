SELECT DISTINCT account_id, event_time, count(*) OVER span AS withdrawal_count,
    min(event_time) OVER span AS first_time,
    count(*) OVER (PARTITION BY account_id, window_start) > 3 AS window_fires
FROM withdrawals
WINDOW span AS (
    PARTITION BY account_id ORDER BY epoch_us(event_time)
    RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW
)
QUALIFY withdrawal_count > 3
