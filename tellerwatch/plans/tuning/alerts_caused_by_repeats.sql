SELECT account_id, reason, window_start, count(*) AS raw_count,
    count(DISTINCT transaction_id) AS distinct_count
FROM withdrawals, reasons
WHERE reason = 'MULTIPLE_WITHDRAWALS' OR (reason = 'REPEATED_FAILED_PIN' AND failed)
GROUP BY ALL
HAVING raw_count > 3 AND distinct_count <= 3
