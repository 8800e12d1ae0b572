SELECT column_name, item, count(*) AS attempts_estimate,
    (SELECT count(*) FROM withdrawals WHERE failed) AS all_attempts
FROM (FROM withdrawals WHERE failed)
UNPIVOT (item FOR column_name IN (account_id, customer_id, city))
GROUP BY column_name, item
HAVING attempts_estimate * 100 > (SELECT count(*) FROM withdrawals WHERE failed)
