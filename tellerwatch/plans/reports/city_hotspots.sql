SELECT city, area, count(account_id) AS withdrawals,
    count(*) FILTER (high OR withdrawal_count > 3) AS flagged,
    flagged / greatest(count(account_id), 1) AS flagged_share,
    (rank() OVER (PARTITION BY area ORDER BY flagged_share DESC))::INT AS area_rank
FROM withdrawals w JOIN account_windows USING (account_id, window_start)
RIGHT JOIN city_sites USING (city)
GROUP BY city, area
