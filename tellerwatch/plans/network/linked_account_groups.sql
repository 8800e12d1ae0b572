WITH RECURSIVE reached AS (
    SELECT DISTINCT account_id, account_id AS origin FROM links
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (account_id) WHERE origin < neighbour
)
SELECT DISTINCT account_id, group_id,
    count(DISTINCT account_id) OVER (PARTITION BY group_id) AS group_accounts,
    count(DISTINCT customer_id) OVER (PARTITION BY group_id) AS group_customers
FROM (SELECT account_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN links USING (account_id)
