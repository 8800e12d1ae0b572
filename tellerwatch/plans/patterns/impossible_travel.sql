WITH stops AS (
    SELECT DISTINCT account_id, event_time, city, radians(latitude) AS north,
        radians(longitude) AS east
    FROM withdrawals JOIN city_sites USING (city)
    WHERE isfinite(latitude) AND isfinite(longitude)
),
legs AS (
    SELECT *, lag(stops) OVER (PARTITION BY account_id ORDER BY event_time, city) AS origin
    FROM stops
)
SELECT account_id, event_time AS to_time, city AS to_city, origin.event_time AS from_time,
    origin.city AS from_city,
    2 * 6371 * asin(sqrt(least(1,
        sin((north - origin.north) / 2) ** 2
        + cos(north) * cos(origin.north) * sin((east - origin.east) / 2) ** 2
    ))) AS distance_km
FROM legs
WHERE from_city <> to_city
    AND distance_km > (epoch_us(to_time) - epoch_us(from_time)) / 3.6e9 * 900
