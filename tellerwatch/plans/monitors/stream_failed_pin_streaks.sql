WITH ordered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_order AS streak,
        row_number() OVER in_order AS place, lead(event_time) OVER in_order AS next_time
    FROM topic_withdrawals
    WINDOW in_order AS (PARTITION BY account_id ORDER BY event_time, partition_no, msg_offset)
)
SELECT account_id, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS attempts, arg_max_null(next_time, place) AS ended_at
FROM ordered
WHERE failed
GROUP BY account_id, streak
HAVING attempts > 3
