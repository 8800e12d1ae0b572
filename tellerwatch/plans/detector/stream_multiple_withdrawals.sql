SELECT account_id, window_start, batch_id, row_count AS withdrawal_count, total_amount, row_key
FROM window_versions
WHERE reason = 'MULTIPLE_WITHDRAWALS' AND row_count > 3
