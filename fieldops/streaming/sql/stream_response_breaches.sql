-- uses: conform_orders
SELECT channel, city, time_bucket(INTERVAL 6 HOUR, travel_start) - to_hours(hours_back) AS window_start,
       count(*) AS visits, count(*) FILTER (response_min > if(channel = 'COMERCIAL', 7200, 1440)) AS breaches,
       max(response_min) AS max_response_min
FROM (
    SELECT *, date_sub('minute', requested_at, travel_start) AS response_min, unnest([0, 6, 12, 18]) AS hours_back
    FROM conform_orders
    WHERE city IS NOT NULL AND requested_at IS NOT NULL AND travel_start IS NOT NULL
)
GROUP BY ALL
HAVING breaches > 0
