-- Derived tables that the statements beside the jobs build on, with the default rule settings.
WITH patterns AS (
    SELECT
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?' AS iso_time,
        '("(?:[^"]|"")+"|[^,"][^,]*)' AS csv_field
),
reasons AS (
    SELECT unnest([
        'HIGH_VALUE_WITHDRAWAL', 'MULTIPLE_WITHDRAWALS', 'MULTIPLE_CITIES', 'REPEATED_FAILED_PIN'
    ]) AS reason
),

-- The archive.
valid_rows AS (
    SELECT *, to_timestamp(floor(epoch(event_time) / 300) * 300)::TIMESTAMP AS window_start,
        upper(pin_status) = 'FAILED' AS failed, amount > 50000 OR isnan(amount) AS high
    FROM (
        SELECT b.*, try_cast(txn_time AS TIMESTAMPTZ)::TIMESTAMP AS event_time
        FROM bank_transactions b, patterns
        WHERE regexp_full_match(txn_time, iso_time)
    )
    WHERE COLUMNS(*) IS NOT NULL
),
withdrawals AS (
    SELECT * FROM valid_rows WHERE upper(transaction_type) = 'WITHDRAWAL'
),
account_windows AS (
    SELECT account_id, window_start, count(*) AS withdrawal_count, sum(amount) AS total_amount,
        count(DISTINCT city) AS city_count, string_agg(DISTINCT city, ',' ORDER BY city) AS cities,
        count(*) FILTER (failed) AS failed_pin_attempts
    FROM withdrawals
    GROUP BY ALL
),
window_alerts AS (
    SELECT * FROM (
        SELECT account_id, window_start,
            unnest(['MULTIPLE_WITHDRAWALS', 'MULTIPLE_CITIES', 'REPEATED_FAILED_PIN']) AS reason,
            unnest([withdrawal_count, city_count, failed_pin_attempts]) AS alert_count
        FROM account_windows
    )
    WHERE alert_count > 3
),
alerts AS (
    SELECT account_id, reason, window_start AS alert_time, window_start FROM window_alerts
    UNION ALL
    SELECT account_id, 'HIGH_VALUE_WITHDRAWAL', event_time, window_start FROM withdrawals WHERE high
),
links AS (
    SELECT DISTINCT account_id, customer_id
    FROM valid_rows
    WHERE account_id <> '' AND customer_id <> ''
),
neighbours AS (
    SELECT DISTINCT a.account_id, b.account_id AS neighbour
    FROM links a JOIN links b USING (customer_id)
),

-- The topic.
payloads AS (
    SELECT *, CASE
        WHEN encode(text) = msg_value AND json_valid(text) AND regexp_matches(text, '^\s*\{')
        THEN text END AS body
    FROM (SELECT *, decode(msg_value, 'ignore') AS text FROM topic_messages)
),
payload_fields AS (
    SELECT partition_no, msg_offset, broker_time, field.key AS field_name,
        arg_max(field.type, field.id) AS field_type,
        arg_max_null(field.value ->> '$', field.id) AS field_text
    FROM payloads, json_each(body) field
    GROUP BY ALL
),
decoded_messages AS (
    SELECT fields.*,
        CASE WHEN regexp_full_match(txn_time, iso_time)
            THEN try_cast(txn_time AS TIMESTAMPTZ)::TIMESTAMP END AS event_time
    FROM patterns, (
        SELECT partition_no, msg_offset, broker_time,
            max(field_text) FILTER (field_name = 'transactionId') AS transaction_id,
            max(field_text) FILTER (field_name = 'accountId') AS account_id,
            max(field_text) FILTER (field_name = 'customerId') AS customer_id,
            max(field_text) FILTER (field_name = 'transactionType') AS transaction_type,
            max(try_cast(field_text AS DOUBLE)) FILTER (
                field_name = 'amount' AND (
                    field_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    OR field_text IN ('NaN', 'Infinity', '-Infinity')
                )
            ) AS amount,
            max(field_text) FILTER (field_name = 'timestamp') AS txn_time,
            max(field_text) FILTER (field_name = 'location') AS city,
            max(field_text) FILTER (field_name = 'pinStatus') AS pin_status
        FROM topic_messages LEFT JOIN payload_fields USING (partition_no, msg_offset, broker_time)
        GROUP BY ALL
    ) fields
),
day_batches AS (
    SELECT broker_date, row_number() OVER (ORDER BY broker_date) - 1 AS batch_id
    FROM (SELECT DISTINCT broker_time::DATE AS broker_date FROM topic_messages)
),
valid_messages AS (
    SELECT *, to_timestamp(floor(epoch(event_time) / 300) * 300)::TIMESTAMP AS window_start,
        upper(pin_status) = 'FAILED' AS failed, amount > 50000 AS high
    FROM decoded_messages JOIN day_batches ON broker_time::DATE = broker_date
    WHERE COLUMNS(*) IS NOT NULL
),
topic_withdrawals AS (
    SELECT * FROM valid_messages WHERE upper(transaction_type) = 'WITHDRAWAL'
),
topic_window_alerts AS (
    SELECT * FROM (
        SELECT account_id, window_start, sum(amount) AS total_amount,
            string_agg(DISTINCT city, ',' ORDER BY city) AS cities,
            unnest(['MULTIPLE_WITHDRAWALS', 'MULTIPLE_CITIES', 'REPEATED_FAILED_PIN']) AS reason,
            unnest([count(*), count(DISTINCT city), count(*) FILTER (failed)]) AS alert_count
        FROM topic_withdrawals
        GROUP BY account_id, window_start
    )
    WHERE alert_count > 3
),

-- The topic as the window rules see it in daily batches.
rule_rows AS (
    SELECT *
    FROM topic_withdrawals, reasons
    WHERE reason <> 'HIGH_VALUE_WITHDRAWAL' AND (failed OR reason <> 'REPEATED_FAILED_PIN')
),
rule_cutoffs AS (
    SELECT r.reason, b.batch_id, max(seen.event_time) - INTERVAL 2 MINUTE AS cutoff
    FROM reasons r CROSS JOIN day_batches b
    LEFT JOIN rule_rows seen ON seen.reason = r.reason AND seen.batch_id <= b.batch_id - 2
    WHERE r.reason <> 'HIGH_VALUE_WITHDRAWAL'
    GROUP BY ALL
),
timely_rows AS (
    SELECT *
    FROM rule_rows JOIN rule_cutoffs USING (reason, batch_id)
    WHERE cutoff IS NULL OR window_start + INTERVAL 5 MINUTE > cutoff
),
window_versions AS (
    SELECT reason, account_id, window_start, touched.batch_id, count(*) AS row_count,
        sum(amount) AS total_amount, count(DISTINCT city) AS city_count,
        string_agg(DISTINCT city, ',' ORDER BY city) AS cities,
        concat_ws(
            '_', account_id, reason, strftime(window_start, '%Y-%m-%d %H:%M:%S.0'), touched.batch_id
        ) AS row_key
    FROM (SELECT DISTINCT reason, account_id, window_start, batch_id FROM timely_rows) touched
    JOIN timely_rows so_far USING (reason, account_id, window_start)
    WHERE so_far.batch_id <= touched.batch_id
    GROUP BY reason, account_id, window_start, touched.batch_id
),

-- Export files.
export_fields AS (
    SELECT file_name, line_no, [
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text, csv_field)
    ] AS fields
    FROM csv_lines, patterns
    WHERE line_no > 1 AND regexp_full_match(line_text, csv_field || '(,' || csv_field || '){6}')
),
export_rows AS (
    SELECT file_name, line_no, fields[1] AS transaction_id, fields[2] AS account_id,
        fields[3] AS customer_id, fields[4] AS transaction_type,
        try_cast(fields[5] AS DOUBLE) AS amount, fields[6] AS txn_time, fields[7] AS city,
        'SUCCESS' AS pin_status, try_cast(fields[6] AS TIMESTAMPTZ)::TIMESTAMP AS event_time
    FROM export_fields, patterns
    WHERE regexp_full_match(fields[5], '[+-]?(\d+\.?\d*|\.\d+)')
        AND regexp_full_match(fields[6], iso_time) AND event_time IS NOT NULL
),

-- Waiting and stored alerts.
keyed_puts AS (
    SELECT *, coalesce(account_id, 'UNKNOWN') AS key_account,
        coalesce(
            CASE WHEN reason = 'HIGH_VALUE_WITHDRAWAL' THEN txn_time
                ELSE strftime(window_start, '%Y-%m-%d %H:%M:%S.0') END,
            'UNKNOWN'
        ) AS key_time,
        concat_ws('_', key_account, reason, key_time, batch_id) AS row_key
    FROM pending_alerts
),
cell_layout (only_for, cell_family, cell_qualifier) AS (
    VALUES
        (NULL, 'transaction', 'accountId'),
        (NULL, 'transaction', 'timestamp'),
        (NULL, 'fraud', 'reason'),
        (NULL, 'fraud', 'batchId'),
        (NULL, 'fraud', 'detectedAt'),
        ('HIGH_VALUE_WITHDRAWAL', 'transaction', 'transactionId'),
        ('HIGH_VALUE_WITHDRAWAL', 'transaction', 'customerId'),
        ('HIGH_VALUE_WITHDRAWAL', 'transaction', 'transactionType'),
        ('HIGH_VALUE_WITHDRAWAL', 'transaction', 'amount'),
        ('HIGH_VALUE_WITHDRAWAL', 'transaction', 'location'),
        ('HIGH_VALUE_WITHDRAWAL', 'transaction', 'pinStatus'),
        ('MULTIPLE_WITHDRAWALS', 'fraud', 'withdrawalCount'),
        ('MULTIPLE_WITHDRAWALS', 'fraud', 'totalAmount'),
        ('MULTIPLE_CITIES', 'fraud', 'cityCount'),
        ('MULTIPLE_CITIES', 'fraud', 'cities'),
        ('REPEATED_FAILED_PIN', 'fraud', 'failedPinAttempts')
),
double_texts AS (
    SELECT number, arg_min(
        CASE WHEN isnan(number) THEN 'NaN'
            WHEN isinf(number) THEN if(number > 0, 'Infinity', '-Infinity')
            WHEN number = 0 OR (abs(number) >= 0.001 AND abs(number) < 1e7) THEN number::VARCHAR
            ELSE split_part(scientific, 'e', 1) || 'E' || split_part(scientific, 'e', 2)::INT END,
        decimals
    ) AS text
    FROM (
        SELECT number, decimals, printf('%.' || decimals || 'e', number) AS scientific
        FROM (SELECT DISTINCT unnest([amount, total_amount]) AS number FROM pending_alerts),
            range(1, 17) precisions(decimals)
    )
    WHERE scientific::DOUBLE = number
    GROUP BY number
),
put_cells AS (
    SELECT row_key, cell_family, cell_qualifier, coalesce(
        CASE cell_qualifier
            WHEN 'accountId' THEN key_account
            WHEN 'timestamp' THEN key_time
            WHEN 'reason' THEN reason
            WHEN 'batchId' THEN batch_id::VARCHAR
            WHEN 'detectedAt' THEN '2025-03-03T00:00:00Z'
            WHEN 'transactionId' THEN transaction_id
            WHEN 'customerId' THEN customer_id
            WHEN 'transactionType' THEN transaction_type
            WHEN 'amount' THEN amounts.text
            WHEN 'location' THEN city
            WHEN 'pinStatus' THEN pin_status
            WHEN 'withdrawalCount' THEN withdrawal_count::VARCHAR
            WHEN 'totalAmount' THEN totals.text
            WHEN 'cityCount' THEN city_count::VARCHAR
            WHEN 'cities' THEN array_to_string(cities, ',')
            WHEN 'failedPinAttempts' THEN failed_pin_attempts::VARCHAR
        END, '') AS cell_value
    FROM (FROM keyed_puts QUALIFY put_no = max(put_no) OVER (PARTITION BY row_key)) winners
    JOIN cell_layout ON coalesce(only_for, reason) = reason
    LEFT JOIN double_texts amounts ON amounts.number = amount
    LEFT JOIN double_texts totals ON totals.number = total_amount
),
stored_alerts AS (
    SELECT row_key, cell, cardinality(cell)::BIGINT AS cell_count, cell['fraud:reason'] AS reason,
        cell['transaction:accountId'] AS account_id, cell['transaction:timestamp'] AS time_text,
        CASE WHEN regexp_full_match(time_text, iso_time)
            THEN try_cast(time_text AS TIMESTAMPTZ)::TIMESTAMP END AS alert_time,
        CASE WHEN regexp_full_match(cell['fraud:detectedAt'], iso_time)
            THEN try_cast(cell['fraud:detectedAt'] AS TIMESTAMPTZ)::TIMESTAMP END AS detected_at
    FROM patterns, (
        SELECT row_key,
            map_from_entries(list((cell_family || ':' || cell_qualifier, cell_value))) AS cell
        FROM alert_cells
        GROUP BY row_key
    )
)
