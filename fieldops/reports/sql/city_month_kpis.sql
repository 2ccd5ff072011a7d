-- uses: dated_visits
SELECT channel, city, month_start, count(*) AS visits,
       count(DISTINCT any_order) AS order_count, count(DISTINCT failed_order) AS failed_orders,
       failed_orders / nullif(order_count, 0) AS failure_rate, avg(response_min) AS mean_response_min,
       avg(travel_min) AS mean_travel_min, avg(service_min) AS mean_service_min
FROM dated_visits
GROUP BY channel, city, month_start
