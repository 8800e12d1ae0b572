SELECT partition_no, lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing, last_missing - first_missing + 1 AS lost_messages,
    (lag(broker_time) OVER in_order)::TIMESTAMP AS time_before, broker_time::TIMESTAMP AS time_after
FROM topic_messages
WINDOW in_order AS (PARTITION BY partition_no ORDER BY msg_offset)
QUALIFY lost_messages > 0
