-- uses: conform_orders
SELECT crew, CAST(date_trunc('month', travel_start) AS DATE) AS month_start,
       count(DISTINCT order_id) FILTER (channel = 'COMERCIAL') AS commercial_count,
       count(DISTINCT order_id) FILTER (channel = 'EMERGENCIAL') AS emergency_count,
       CAST(count(DISTINCT CAST(travel_start AS DATE)) AS INTEGER) AS active_days,
       max(travel_start) AS last_start, first(city ORDER BY travel_start DESC, city DESC NULLS LAST) AS last_city
FROM conform_orders
WHERE crew IS NOT NULL AND travel_start IS NOT NULL
GROUP BY ALL
