WITH RECURSIVE reached (account_id, hops, nearest_source) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, 0, account_id
    FROM links JOIN alert_cells ON cell_value = account_id
    WHERE cell_family = 'transaction' AND cell_qualifier = 'accountId'
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_source)
    FROM reached JOIN neighbours USING (account_id)
    WHERE neighbour NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
