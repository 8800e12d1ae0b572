WITH fresh AS (
    SELECT account_id, count(*) AS new_alerts, list(DISTINCT reason) AS new_reasons
    FROM alerts
    GROUP BY ALL
),
past AS (
    SELECT account_id, count(DISTINCT (reason, time_text)) AS stored,
        list(DISTINCT reason) AS past_reasons
    FROM stored_alerts
    WHERE reason IS NOT NULL AND time_text IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, new_alerts, coalesce(stored, 0) AS past_alerts,
    len(list_intersect(new_reasons, coalesce(past_reasons, []))) AS repeated_reasons
FROM fresh LEFT JOIN past USING (account_id)
