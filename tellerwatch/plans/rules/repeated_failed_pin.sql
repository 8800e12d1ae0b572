SELECT account_id, window_start, failed_pin_attempts
FROM account_windows
WHERE failed_pin_attempts > 3
