SELECT account_id, window_start, batch_id, row_count AS failed_pin_attempts, row_key
FROM window_versions
WHERE reason = 'REPEATED_FAILED_PIN' AND row_count > 3
