WITH RECURSIVE high_values AS (FROM topic_withdrawals WHERE high),
raised AS (
    SELECT account_id, min(event_time) AS raised_at FROM high_values GROUP BY account_id
    UNION ALL
    SELECT account_id, min(event_time)
    FROM raised JOIN high_values USING (account_id)
    WHERE event_time >= raised_at + INTERVAL 1800 SECOND
    GROUP BY account_id
)
SELECT account_id, raised_at, count(*) AS covered, max(amount) AS max_amount
FROM raised JOIN high_values USING (account_id)
WHERE event_time >= raised_at AND event_time < raised_at + INTERVAL 1800 SECOND
GROUP BY ALL
