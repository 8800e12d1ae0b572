WITH fraud_dates AS (
    SELECT account_id, min(event_time::DATE) AS fraud_date
    FROM withdrawals JOIN fraud_verdicts USING (transaction_id)
    WHERE is_fraud
    GROUP BY ALL
),
exposures AS (
    SELECT account_id, city, event_time::DATE AS visit_date, fraud_date IS NOT NULL AS is_victim
    FROM withdrawals LEFT JOIN fraud_dates USING (account_id)
    WHERE fraud_date IS NULL OR fraud_date > visit_date
),
usual AS (
    SELECT visit_date,
        count(DISTINCT account_id) FILTER (is_victim) / count(DISTINCT account_id) AS usual_share
    FROM exposures
    GROUP BY ALL
)
SELECT city, visit_date, count(DISTINCT account_id) AS exposed_accounts,
    count(DISTINCT account_id) FILTER (is_victim) AS victims,
    victims / exposed_accounts / usual_share AS lift
FROM exposures JOIN usual USING (visit_date)
GROUP BY city, visit_date, usual_share
HAVING victims >= 2
