SELECT account_id, count(*) AS transaction_count, count(*) FILTER (withdrawn) AS withdrawal_count,
    count(*) FILTER (withdrawn AND failed) AS failed_pin_attempts,
    coalesce(sum(amount) FILTER (withdrawn AND isfinite(amount)), 0) AS total_amount,
    min(event_time) AS first_time, max(event_time) AS last_time,
    last(city ORDER BY event_time, partition_no, msg_offset) AS last_city
FROM (SELECT *, upper(transaction_type) = 'WITHDRAWAL' AS withdrawn FROM valid_messages)
GROUP BY account_id
