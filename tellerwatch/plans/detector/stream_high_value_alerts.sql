SELECT concat_ws('_', account_id, 'HIGH_VALUE_WITHDRAWAL', txn_time, batch_id) AS row_key, batch_id,
    transaction_id, account_id, customer_id, transaction_type, amount, txn_time, city, pin_status
FROM topic_withdrawals
WHERE high
