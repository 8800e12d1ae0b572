WITH grouped AS (
    SELECT *, CASE
        WHEN reason IN ('MULTIPLE_WITHDRAWALS', 'MULTIPLE_CITIES', 'REPEATED_FAILED_PIN')
            AND account_id <> 'UNKNOWN' AND time_text <> 'UNKNOWN'
            AND regexp_full_match(cell['fraud:batchId'], '\d{1,18}')
        THEN [reason, account_id, time_text] ELSE [row_key] END AS alert
    FROM stored_alerts
)
SELECT row_key, count(*) OVER (PARTITION BY alert) AS versions, cell_count
FROM grouped
QUALIFY row_number() OVER (
    PARTITION BY alert ORDER BY try_cast(cell['fraud:batchId'] AS BIGINT) DESC, row_key DESC
) = 1
