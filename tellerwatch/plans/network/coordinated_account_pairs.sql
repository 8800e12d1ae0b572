WITH bursts AS (
    SELECT account_id, city, window_start FROM withdrawals GROUP BY ALL HAVING count(*) > 3
)
SELECT a.account_id AS account_a, b.account_id AS account_b, count(*) AS shared_bursts,
    min(window_start) AS first_window, max(window_start) AS last_window
FROM bursts a JOIN bursts b USING (city, window_start)
WHERE a.account_id < b.account_id
GROUP BY ALL
HAVING shared_bursts >= 2
