WITH readable AS (
    SELECT *,
        map_from_entries([
            (entry.key, try_cast(entry.value AS BIGINT)) FOR entry IN map_entries(cell)
            IF regexp_full_match(entry.value, '\d+')
        ]) AS whole,
        map_from_entries([
            (entry.key, try_cast(entry.value AS DOUBLE)) FOR entry IN map_entries(cell)
            IF regexp_full_match(entry.value, '[-+.\deE]+|NaN|-?Infinity')
        ]) AS number
    FROM stored_alerts
)
SELECT row_key, account_id, reason, alert_time, whole['fraud:batchId'] AS batch_id, detected_at,
    cell['transaction:transactionId'] AS transaction_id,
    cell['transaction:customerId'] AS customer_id,
    cell['transaction:transactionType'] AS transaction_type,
    number['transaction:amount'] AS amount,
    cell['transaction:location'] AS city,
    cell['transaction:pinStatus'] AS pin_status,
    whole['fraud:withdrawalCount'] AS withdrawal_count,
    number['fraud:totalAmount'] AS total_amount,
    whole['fraud:cityCount'] AS city_count,
    cell['fraud:cities'] AS cities,
    whole['fraud:failedPinAttempts'] AS failed_pin_attempts
FROM readable
