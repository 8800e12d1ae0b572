WITH expected AS (
    SELECT row_key, cell_family, cell_qualifier, true AS is_expected
    FROM stored_alerts JOIN cell_layout ON only_for IS NULL OR only_for = reason
)
SELECT row_key,
    CASE WHEN is_expected IS NULL THEN 'EXTRA_CELL' WHEN cell_value IS NULL THEN 'MISSING_CELL'
        WHEN cell_value = '' THEN 'EMPTY_CELL' END AS finding,
    cell_family || ':' || cell_qualifier AS cell_name
FROM expected FULL JOIN alert_cells USING (row_key, cell_family, cell_qualifier)
WHERE finding IS NOT NULL
UNION ALL
SELECT row_key, 'UNKNOWN_REASON', '' FROM stored_alerts WHERE reason NOT IN (FROM reasons)
UNION ALL
SELECT row_key, 'KEY_MISMATCH', ''
FROM stored_alerts
WHERE row_key <> account_id || '_' || reason || '_' || time_text || '_' || cell['fraud:batchId']
