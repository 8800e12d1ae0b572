WITH hours AS (
    SELECT city, date_trunc('hour', event_time) AS hour_start, count(*) AS withdrawals,
        count(*) FILTER (w.failed) AS failed,
        count(DISTINCT account_id) FILTER (w.failed) AS failed_accounts
    FROM withdrawals w
    GROUP BY ALL
)
SELECT * FROM (
    SELECT now.*, sum(base.withdrawals)::BIGINT AS base_withdrawals,
        sum(base.failed)::BIGINT AS base_failed
    FROM hours now JOIN hours base USING (city)
    WHERE base.hour_start >= now.hour_start - INTERVAL 24 HOUR AND base.hour_start < now.hour_start
    GROUP BY ALL
)
WHERE failed >= 10 AND failed * base_withdrawals > 3 * base_failed * withdrawals
