WITH sides AS (
    SELECT side, transaction_id, count(*) AS row_count, list_sort(list(DISTINCT
        (account_id, customer_id, transaction_type, amount, txn_time, city, pin_status)
    )) AS records
    FROM (
        SELECT 'topic' AS side, * FROM valid_messages
        UNION ALL BY NAME
        SELECT 'archive' AS side, * FROM valid_rows
    )
    GROUP BY ALL
)
SELECT transaction_id, coalesce(topic.row_count, 0) AS topic_rows,
    coalesce(archive.row_count, 0) AS archive_rows,
    CASE WHEN archive_rows = 0 THEN 'TOPIC_ONLY' WHEN topic_rows = 0 THEN 'ARCHIVE_ONLY'
        WHEN topic.records = archive.records THEN 'SAME' ELSE 'DIFFERENT' END AS status
FROM (FROM sides WHERE side = 'topic') topic
FULL JOIN (FROM sides WHERE side = 'archive') archive USING (transaction_id)
