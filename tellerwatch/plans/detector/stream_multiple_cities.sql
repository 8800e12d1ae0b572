SELECT account_id, window_start, batch_id, city_count, cities, row_key
FROM window_versions
WHERE reason = 'MULTIPLE_CITIES' AND city_count > 3
