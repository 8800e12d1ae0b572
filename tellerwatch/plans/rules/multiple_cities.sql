SELECT account_id, window_start, city_count, cities FROM account_windows WHERE city_count > 3
