SELECT customer_id, window_start, count(*) AS withdrawal_count,
    count(DISTINCT account_id) AS account_count, sum(amount) AS total_amount,
    list_max(map_values(histogram(account_id))) <= 3 AS hidden
FROM withdrawals
WHERE customer_id <> ''
GROUP BY ALL
HAVING withdrawal_count > 3 AND account_count >= 2
