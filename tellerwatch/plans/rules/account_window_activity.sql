SELECT account_id, window_start, transaction_count,
    coalesce(withdrawal_count, 0) AS withdrawal_count, coalesce(total_amount, 0) AS total_amount,
    coalesce(failed_pin_attempts, 0) AS failed_pin_attempts, coalesce(city_count, 0) AS city_count,
    coalesce(cities, '') AS cities
FROM (SELECT account_id, window_start, count(*) AS transaction_count FROM valid_rows GROUP BY ALL)
LEFT JOIN account_windows USING (account_id, window_start)
