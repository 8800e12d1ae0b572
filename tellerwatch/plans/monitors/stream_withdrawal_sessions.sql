WITH starts AS (
    SELECT account_id, event_time AS first_time
    FROM (SELECT DISTINCT account_id, event_time FROM topic_withdrawals)
    QUALIFY coalesce(
        event_time > lag(event_time) OVER (PARTITION BY account_id ORDER BY event_time)
            + INTERVAL 300 SECOND,
        true
    )
)
SELECT w.account_id, first_time, max(event_time) AS last_time, count(*) AS withdrawal_count,
    sum(amount) AS total_amount, count(DISTINCT city) AS city_count
FROM topic_withdrawals w
ASOF JOIN starts s ON w.account_id = s.account_id AND w.event_time >= s.first_time
GROUP BY 1, 2
HAVING withdrawal_count > 3
