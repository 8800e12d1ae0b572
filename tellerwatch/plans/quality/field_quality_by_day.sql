WITH fields AS (
    FROM (
        SELECT * EXCLUDE (arrived_at) REPLACE ((amount + 0.0)::VARCHAR AS amount),
            arrived_at::DATE AS arrival_date
        FROM bank_transactions
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (arrival_date))))
)
SELECT arrival_date, column_name, count(*) AS records, count(*) FILTER (text IS NULL) AS null_values,
    count(text) FILTER (CASE column_name
        WHEN 'amount' THEN NOT isfinite(text::DOUBLE)
        WHEN 'txn_time' THEN
            NOT regexp_full_match(text, iso_time) OR try_cast(text AS TIMESTAMPTZ) IS NULL
    END) AS unreadable_values,
    count(*) FILTER (text = '') AS empty_values,
    count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_values,
    count(DISTINCT text) AS distinct_values
FROM fields, patterns
GROUP BY ALL
