SELECT transaction_id, account_id, customer_id, transaction_type, amount, txn_time, city,
    pin_status, broker_time::TIMESTAMP AS arrived_at
FROM valid_messages ANTI JOIN bank_transactions USING (transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY broker_time, partition_no, msg_offset
) = 1
