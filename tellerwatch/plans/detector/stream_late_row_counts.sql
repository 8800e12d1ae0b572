SELECT reason, batch_id, cutoff, count(event_time) AS seen_rows,
    count(*) FILTER (window_start + INTERVAL 5 MINUTE <= cutoff) AS dropped_rows
FROM rule_cutoffs LEFT JOIN rule_rows USING (reason, batch_id)
GROUP BY ALL
