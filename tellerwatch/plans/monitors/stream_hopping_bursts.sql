SELECT account_id, date_trunc('minute', event_time) - to_minutes(back) AS window_start,
    count(*) AS withdrawal_count, sum(amount) AS total_amount
FROM topic_withdrawals, range(5) hops(back)
GROUP BY 1, 2
HAVING withdrawal_count > 3
