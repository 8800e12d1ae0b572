SELECT reason, batch_id, count(*) AS alerts, count(DISTINCT account_id) AS accounts,
    (sum(count(*)) OVER (PARTITION BY reason ORDER BY batch_id))::BIGINT AS alerts_so_far
FROM pending_alerts
GROUP BY reason, batch_id
