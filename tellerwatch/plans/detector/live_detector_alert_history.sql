SELECT concat_ws('_', account_id, 'HIGH_VALUE_WITHDRAWAL', txn_time, batch_id) AS row_key, batch_id,
    account_id, 'HIGH_VALUE_WITHDRAWAL' AS reason, event_time AS alert_time, amount AS measure,
    transaction_id, NULL::DOUBLE AS total_amount, NULL::VARCHAR AS cities
FROM topic_withdrawals WHERE high
UNION ALL
SELECT row_key, batch_id, account_id, reason, window_start,
    if(reason = 'MULTIPLE_CITIES', city_count, row_count) AS measure, NULL,
    CASE reason WHEN 'MULTIPLE_WITHDRAWALS' THEN total_amount END,
    CASE reason WHEN 'MULTIPLE_CITIES' THEN cities END
FROM window_versions WHERE measure > 3
