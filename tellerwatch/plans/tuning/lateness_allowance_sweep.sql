WITH allowances AS (SELECT unnest([0, 120, 600, 3600, 86400]) AS allowance_seconds),
tried AS (
    SELECT *, arrived_at::TIMESTAMP < window_start + to_seconds(300 + allowance_seconds) AS kept,
        if(reason = 'MULTIPLE_CITIES', city, (row_number() OVER ())::VARCHAR) AS counted
    FROM withdrawals, allowances, reasons
    WHERE failed OR reason <> 'REPEATED_FAILED_PIN'
),
counts AS (
    SELECT allowance_seconds, reason, count(*) FILTER (NOT kept) AS lost,
        count(DISTINCT counted) AS with_all, count(DISTINCT counted) FILTER (kept) AS with_kept
    FROM tried
    GROUP BY allowance_seconds, reason, account_id, window_start
)
SELECT allowance_seconds, reason, coalesce(sum(lost), 0)::BIGINT AS lost_rows,
    count(*) FILTER (with_all > 3) AS full_alerts,
    count(*) FILTER (with_all > 3 AND with_kept <= 3) AS missed_alerts
FROM allowances CROSS JOIN reasons LEFT JOIN counts USING (allowance_seconds, reason)
WHERE reason <> 'HIGH_VALUE_WITHDRAWAL'
GROUP BY ALL
