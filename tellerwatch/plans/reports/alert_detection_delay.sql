SELECT reason, detected_date, len(delays) AS alerts,
    delays[(len(delays) + 1) // 2] AS median_seconds,
    delays[(len(delays) * 95 + 99) // 100] AS p95_seconds, delays[-1] AS max_seconds
FROM (
    SELECT reason, detected_at::DATE AS detected_date,
        list_sort(list((epoch_us(detected_at) - epoch_us(alert_time)) / 1e6)) AS delays
    FROM stored_alerts
    WHERE reason IS NOT NULL AND alert_time IS NOT NULL AND detected_at IS NOT NULL
    GROUP BY ALL
)
