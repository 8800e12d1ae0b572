SELECT 'AC1000000000_' || reason || '_' AS start_key,
    (dense_rank() OVER (PARTITION BY reason ORDER BY row_key))::INT AS hit_no, alert_cells.*
FROM reasons, alert_cells
WHERE row_key >= start_key
QUALIFY hit_no <= 3
