SELECT alert_date,
    (row_number() OVER (
        PARTITION BY alert_date ORDER BY reason_count DESC, alerts DESC, account_id
    ))::INT AS place,
    account_id, reason_count, alerts
FROM (
    SELECT alert_time::DATE AS alert_date, account_id, count(DISTINCT reason) AS reason_count,
        count(*) AS alerts
    FROM alerts
    GROUP BY ALL
)
QUALIFY place <= 20
