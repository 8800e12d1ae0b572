WITH usable AS (FROM rule_settings WHERE window_seconds > 0),
tried AS (
    SELECT setting_id, account_id,
        unnest(['MULTIPLE_WITHDRAWALS', 'MULTIPLE_CITIES', 'REPEATED_FAILED_PIN']) AS reason,
        unnest([
            count(*) > max_withdrawals,
            count(DISTINCT city) > max_cities,
            count(*) FILTER (failed) > greatest(max_failed_pins, 0)
        ]) AS fires
    FROM usable, withdrawals
    GROUP BY setting_id, max_withdrawals, max_cities, max_failed_pins, account_id,
        floor(epoch(event_time) / window_seconds)
    UNION ALL
    SELECT setting_id, account_id, 'HIGH_VALUE_WITHDRAWAL',
        amount > max_amount OR (isnan(amount) AND NOT isnan(max_amount))
    FROM usable, withdrawals
)
SELECT setting_id, reason, count(account_id) AS alerts, count(DISTINCT account_id) AS accounts
FROM usable CROSS JOIN reasons LEFT JOIN (FROM tried WHERE fires) USING (setting_id, reason)
GROUP BY ALL
