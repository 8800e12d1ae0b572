SELECT if(detected_at < TIMESTAMP '2025-02-01', 'EXPIRED', 'LIVE') AS status, reason,
    detected_at::DATE AS detected_date, count(*) AS alerts, sum(cell_count)::BIGINT AS cells
FROM stored_alerts
GROUP BY ALL
