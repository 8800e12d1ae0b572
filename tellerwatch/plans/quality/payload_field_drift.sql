SELECT field_name,
    CASE WHEN field_type = 'VARCHAR' THEN 'string'
        WHEN field_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field_type) END AS json_type,
    count(*) AS messages, min(broker_time)::TIMESTAMP AS first_seen,
    max(broker_time)::TIMESTAMP AS last_seen,
    field_name IN (
        'transactionId', 'accountId', 'customerId', 'transactionType', 'amount', 'timestamp',
        'location', 'pinStatus'
    ) AS declared
FROM payload_fields
GROUP BY 1, 2
