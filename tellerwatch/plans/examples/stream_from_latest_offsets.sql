SELECT partition_no, msg_offset, transaction_id, account_id, event_time
FROM valid_messages message
WHERE NOT EXISTS (
    FROM topic_messages backlog
    WHERE backlog.partition_no = message.partition_no AND backlog.msg_offset >= message.msg_offset
        AND backlog.broker_time < TIMESTAMPTZ '2025-03-04 00:00:00+00'
)
