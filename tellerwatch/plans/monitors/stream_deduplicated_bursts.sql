SELECT account_id, window_start, count(DISTINCT (transaction_id, event_time)) AS withdrawal_count
FROM topic_withdrawals
GROUP BY ALL
HAVING withdrawal_count > 3
