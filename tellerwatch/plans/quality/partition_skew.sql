WITH days AS (SELECT *, broker_time::DATE AS broker_date FROM topic_messages),
top_keys AS (
    SELECT partition_no, broker_date, try(decode(msg_key)) AS top_key, count(*) AS key_messages
    FROM days
    WHERE msg_key IS NOT NULL
    GROUP BY partition_no, broker_date, msg_key
    QUALIFY row_number() OVER (
        PARTITION BY partition_no, broker_date ORDER BY key_messages DESC, msg_key
    ) = 1
)
SELECT partition_no, broker_date, count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    count(DISTINCT msg_key) AS distinct_keys, top_key, coalesce(key_messages, 0) AS top_key_messages,
    messages / avg(messages) OVER (PARTITION BY broker_date) AS load_ratio
FROM days LEFT JOIN top_keys USING (partition_no, broker_date)
GROUP BY partition_no, broker_date, top_key, key_messages
