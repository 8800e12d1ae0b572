SELECT account_id, window_start, count(DISTINCT city) AS raw_count,
    count(DISTINCT cleaned) AS clean_count,
    string_agg(DISTINCT cleaned, ',' ORDER BY cleaned) AS clean_cities
FROM (SELECT *, lower(trim(city, ' ')) AS cleaned FROM withdrawals)
GROUP BY ALL
HAVING raw_count > 3 AND clean_count <= 3
