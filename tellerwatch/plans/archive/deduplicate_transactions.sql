SELECT transaction_id, account_id, customer_id, transaction_type, amount, txn_time, city,
    pin_status, arrived_at::TIMESTAMP AS arrived_at, count(*) OVER same_id AS copies,
    count(DISTINCT (account_id, customer_id, transaction_type, amount, txn_time, city, pin_status))
        OVER same_id AS variants
FROM valid_rows
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (
    same_id
    ORDER BY arrived_at, account_id, customer_id, transaction_type, amount, txn_time, city, pin_status
) = 1
