SELECT account_id, 'HIGH_VALUE_WITHDRAWAL' AS reason, event_time AS alert_time, amount AS measure,
    transaction_id, NULL::DOUBLE AS total_amount, NULL::VARCHAR AS cities
FROM topic_withdrawals WHERE high
UNION ALL
SELECT account_id, reason, window_start, alert_count, NULL,
    CASE reason WHEN 'MULTIPLE_WITHDRAWALS' THEN total_amount END,
    CASE reason WHEN 'MULTIPLE_CITIES' THEN cities END
FROM topic_window_alerts
