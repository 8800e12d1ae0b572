SELECT *, 'KEPT' AS outcome
FROM alert_cells ANTI JOIN put_cells USING (row_key, cell_family, cell_qualifier)
UNION ALL
SELECT *, 'REPLACED' FROM put_cells SEMI JOIN alert_cells USING (row_key, cell_family, cell_qualifier)
UNION ALL
SELECT *, 'ADDED' FROM put_cells ANTI JOIN alert_cells USING (row_key, cell_family, cell_qualifier)
