SELECT account_id, 'HIGH_VALUE_WITHDRAWAL' AS reason, event_time AS alert_time, transaction_id,
    customer_id, amount, city
FROM withdrawals WHERE high
UNION ALL BY NAME
SELECT account_id, 'MULTIPLE_WITHDRAWALS' AS reason, window_start AS alert_time, withdrawal_count,
    total_amount
FROM account_windows WHERE withdrawal_count > 3
UNION ALL BY NAME
SELECT account_id, 'MULTIPLE_CITIES' AS reason, window_start AS alert_time, city_count, cities
FROM account_windows WHERE city_count > 3
UNION ALL BY NAME
SELECT account_id, 'REPEATED_FAILED_PIN' AS reason, window_start AS alert_time, failed_pin_attempts
FROM account_windows WHERE failed_pin_attempts > 3
