WITH winners AS (
    SELECT transaction_id,
        struct_pack(account_id, customer_id, transaction_type, amount, txn_time, city) AS exported
    FROM export_rows
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name DESC, line_no DESC) = 1
),
archive AS (
    SELECT transaction_id, pin_status,
        struct_pack(account_id, customer_id, transaction_type, amount, txn_time, city) AS archived
    FROM bank_transactions
)
SELECT transaction_id, unnest(coalesce(exported, archived)),
    if(archived IS NULL, 'SUCCESS', pin_status) AS pin_status,
    CASE WHEN archived IS NULL THEN 'INSERTED'
        WHEN exported IS NOT NULL AND exported IS DISTINCT FROM archived THEN 'UPDATED'
        ELSE 'KEPT' END AS outcome
FROM archive FULL JOIN winners USING (transaction_id)
