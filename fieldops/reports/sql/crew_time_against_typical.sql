-- uses: build_features
SELECT crew, count(*) AS visits, sum(service_min) AS actual_min, sum(typical) AS typical_min,
       actual_min / typical_min AS time_ratio, count(*) FILTER (service_min > typical) AS slower_visits
FROM (
    SELECT crew, service_min, median(service_min) OVER (PARTITION BY channel, city, order_type) AS typical
    FROM build_features
    WHERE outcome = 'EFETIVA' AND service_min > 0
)
GROUP BY crew
