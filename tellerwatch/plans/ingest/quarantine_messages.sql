WITH present AS (
    SELECT partition_no, msg_offset, list(field_name) AS names
    FROM payload_fields
    WHERE field_type <> 'NULL'
    GROUP BY ALL
),
checked AS (
    SELECT *, [
        name FOR name IN [
            'transactionId', 'accountId', 'customerId', 'transactionType', 'amount', 'timestamp',
            'location', 'pinStatus'
        ] IF NOT list_contains(coalesce(names, []), name)
    ][1] AS first_absent
    FROM payloads JOIN decoded_messages USING (partition_no, msg_offset)
    LEFT JOIN present USING (partition_no, msg_offset)
)
SELECT partition_no, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'NO_PAYLOAD'
        WHEN body IS NULL THEN 'NOT_AN_OBJECT'
        WHEN first_absent IS NOT NULL THEN 'MISSING_FIELD'
        WHEN amount IS NULL THEN 'BAD_AMOUNT'
        WHEN event_time IS NULL THEN 'BAD_TIME' END AS fault,
    CASE fault WHEN 'MISSING_FIELD' THEN first_absent END AS field_name
FROM checked
WHERE fault IS NOT NULL
