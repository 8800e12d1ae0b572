WITH decided AS (
    SELECT coalesce(area, 'UNKNOWN') AS area, amount, is_fraud
    FROM withdrawals JOIN fraud_verdicts USING (transaction_id) LEFT JOIN city_sites USING (city)
    WHERE amount > 0 AND isfinite(amount) AND is_fraud IS NOT NULL
),
tried AS (
    SELECT area, candidate, count(*) AS labelled,
        2 * count(*) FILTER (amount > candidate AND is_fraud)
            / (count(*) FILTER (amount > candidate) + count(*) FILTER (is_fraud)) AS f1
    FROM (SELECT DISTINCT area, unnest([amount, 50000]) AS candidate FROM decided)
    JOIN decided USING (area)
    GROUP BY ALL
    HAVING bool_or(is_fraud)
)
SELECT area, labelled, last(candidate ORDER BY f1, candidate) AS best_limit, max(f1) AS best_f1,
    max(f1) FILTER (candidate = 50000) AS default_f1
FROM tried
GROUP BY ALL
