WITH visits AS (SELECT account_id, lower(trim(city, ' ')) AS city, event_time FROM withdrawals)
SELECT account_id, firsts.city, first_time, count(*) AS earlier_withdrawals,
    count(DISTINCT visits.city) AS earlier_cities
FROM (SELECT account_id, city, min(event_time) AS first_time FROM visits GROUP BY ALL) firsts
JOIN visits USING (account_id)
WHERE event_time < first_time
GROUP BY ALL
HAVING earlier_withdrawals >= 5
