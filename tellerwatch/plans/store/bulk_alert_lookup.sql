WITH starts AS (SELECT DISTINCT key_account || '_' || reason || '_' AS start_key FROM keyed_puts),
hits AS (
    SELECT start_key, unnest(min(row_key, 3)) AS row_key
    FROM starts JOIN (SELECT DISTINCT row_key FROM alert_cells) ON row_key >= start_key
    GROUP BY start_key
)
SELECT start_key, (row_number() OVER (PARTITION BY start_key ORDER BY row_key))::INT AS hit_no,
    row_key, starts_with(row_key, start_key) AS has_prefix
FROM hits
