WITH flags AS (
    SELECT transaction_id, reason
    FROM window_alerts JOIN withdrawals USING (account_id, window_start)
    WHERE failed OR reason <> 'REPEATED_FAILED_PIN'
    UNION
    SELECT transaction_id, 'HIGH_VALUE_WITHDRAWAL' FROM withdrawals WHERE high
),
judged AS (
    SELECT r.reason, is_fraud, EXISTS (
        FROM flags f WHERE f.transaction_id = v.transaction_id AND r.reason IN (f.reason, 'ANY')
    ) AS flagged
    FROM (FROM reasons UNION ALL SELECT 'ANY') r
    LEFT JOIN (FROM fraud_verdicts SEMI JOIN withdrawals USING (transaction_id)) v ON true
)
SELECT reason, count(*) FILTER (flagged AND is_fraud) AS true_hits,
    count(*) FILTER (flagged AND NOT is_fraud) AS false_hits,
    count(*) FILTER (is_fraud AND NOT flagged) AS missed,
    true_hits / nullif(true_hits + false_hits, 0) AS hit_precision,
    true_hits / nullif(true_hits + missed, 0) AS hit_recall
FROM judged
GROUP BY reason
