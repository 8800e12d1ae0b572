WITH raised AS (
    SELECT account_id, 'HIGH_VALUE_WITHDRAWAL' AS reason, txn_time AS key_time, amount AS number,
        transaction_id, customer_id, transaction_type, city, pin_status
    FROM topic_withdrawals
    WHERE high
    QUALIFY row_number() OVER (
        PARTITION BY account_id, txn_time
        ORDER BY (transaction_id, customer_id, transaction_type, amount, city, pin_status) DESC
    ) = 1
    UNION ALL BY NAME
    SELECT account_id, reason, strftime(window_start, '%Y-%m-%d %H:%M:%S.0') AS key_time,
        total_amount AS number, alert_count, cities
    FROM topic_window_alerts
)
SELECT concat_ws('_', account_id, reason, key_time, 0) AS row_key, account_id, reason,
    transaction_id, coalesce(alert_count, number) AS measure,
    CASE reason WHEN 'MULTIPLE_WITHDRAWALS' THEN number END AS total_amount,
    CASE reason WHEN 'MULTIPLE_CITIES' THEN cities END AS cities
FROM raised
