SELECT transaction_id, account_id, customer_id, transaction_type, amount, txn_time, city,
    pin_status, event_time
FROM withdrawals
WHERE high
