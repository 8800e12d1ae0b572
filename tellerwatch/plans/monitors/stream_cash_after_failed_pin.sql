SELECT cash.partition_no, cash.msg_offset, cash.transaction_id, account_id, cash.event_time,
    cash.amount, count(*) AS failed_before, max(attempt.event_time) AS last_failed_at
FROM topic_withdrawals cash JOIN topic_withdrawals attempt USING (account_id)
WHERE upper(cash.pin_status) = 'SUCCESS' AND attempt.failed
    AND attempt.event_time >= cash.event_time - INTERVAL 300 SECOND
    AND attempt.event_time < cash.event_time
GROUP BY ALL
HAVING failed_before >= 2
