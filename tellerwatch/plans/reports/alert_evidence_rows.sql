SELECT account_id, reason, window_start, alert_count, transaction_id, event_time, amount, city,
    pin_status
FROM window_alerts JOIN withdrawals USING (account_id, window_start)
WHERE failed OR reason <> 'REPEATED_FAILED_PIN'
