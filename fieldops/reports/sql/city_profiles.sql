-- uses: build_features
SELECT city, count(DISTINCT channel || order_id) AS order_count,
       coalesce(count(DISTINCT channel || order_id) FILTER (outcome = 'NÃO EFETIVA') / nullif(order_count, 0), 0)
           AS failure_rate,
       avg(response_min) AS mean_response_min, avg(travel_min) AS mean_travel_min,
       avg(service_min) AS mean_service_min
FROM build_features
GROUP BY city
