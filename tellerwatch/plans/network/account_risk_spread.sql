WITH RECURSIVE degrees AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS customers,
        count(*) OVER (PARTITION BY customer_id) AS accounts
    FROM links
),
bases AS (
    SELECT account_id, coalesce(bool_or(is_fraud), false) AS confirmed
    FROM valid_rows LEFT JOIN fraud_verdicts USING (transaction_id)
    WHERE account_id <> '' AND customer_id <> ''
    GROUP BY ALL
),
flows AS (
    SELECT giver.account_id AS giver, taker.account_id, confirmed,
        1 / giver.customers / giver.accounts AS share
    FROM degrees giver JOIN links taker USING (customer_id)
    JOIN bases ON bases.account_id = taker.account_id
),
passes AS (
    SELECT 0 AS pass, account_id, confirmed, confirmed::DOUBLE AS risk FROM bases
    UNION ALL
    SELECT pass + 1, flows.account_id, flows.confirmed,
        0.15 * flows.confirmed::DOUBLE + 0.85 * sum(risk * share)
    FROM passes JOIN flows ON flows.giver = passes.account_id
    WHERE pass < 20
    GROUP BY pass, flows.account_id, flows.confirmed
)
SELECT account_id, confirmed, risk FROM passes WHERE pass = 20
