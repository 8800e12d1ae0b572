SELECT account_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, withdrawal_count,
    total_amount
FROM account_windows
WHERE withdrawal_count > 3
