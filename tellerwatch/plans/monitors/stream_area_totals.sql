SELECT coalesce(area, 'UNKNOWN') AS area, window_start, count(*) AS withdrawal_count,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
    count(*) FILTER (high) AS high_value_count, count(*) FILTER (failed) AS failed_pin_attempts
FROM topic_withdrawals LEFT JOIN city_sites USING (city)
GROUP BY 1, 2
