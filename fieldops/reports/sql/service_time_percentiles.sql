-- uses: build_features
SELECT channel, order_type, order_subtype, count(*) AS visits, quantile_cont(service_min, 0.25) AS p25_min,
       quantile_cont(service_min, 0.5) AS p50_min, quantile_cont(service_min, 0.9) AS p90_min
FROM build_features
WHERE outcome = 'EFETIVA' AND order_type IS NOT NULL
GROUP BY ALL
