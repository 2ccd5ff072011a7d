-- uses: conform_orders
SELECT channel, city, CAST(travel_start AS DATE) AS visit_date, count(*) AS visits,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (outcome = 'NÃO EFETIVA') AS failed_orders
FROM conform_orders
WHERE city IS NOT NULL AND travel_start IS NOT NULL
GROUP BY ALL
