WITH plausible AS (FROM rule_rows WHERE event_time <= broker_time + INTERVAL 60 SECOND),
cutoffs AS (
    SELECT reason, b.batch_id, max(event_time) - INTERVAL 2 MINUTE AS cutoff
    FROM day_batches b JOIN plausible seen ON seen.batch_id <= b.batch_id - 2
    GROUP BY ALL
)
SELECT account_id, reason, window_start AS alert_time,
    if(reason = 'MULTIPLE_CITIES', count(DISTINCT city), count(*)) AS alert_count
FROM plausible LEFT JOIN cutoffs USING (reason, batch_id)
WHERE cutoff IS NULL OR window_start + INTERVAL 5 MINUTE > cutoff
GROUP BY account_id, reason, window_start
HAVING alert_count > 3
