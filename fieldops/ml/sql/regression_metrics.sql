-- uses: build_features
WITH targets AS (
    SELECT channel, order_type, requested_at < TIMESTAMP '2025-01-01' AS is_train,
           unnest(['service_min', 'response_min', 'travel_min']) AS target,
           unnest([service_min, response_min, travel_min]) AS actual
    FROM build_features
), predictions AS (
    SELECT *, coalesce(avg(actual) FILTER (is_train) OVER (PARTITION BY target, channel, order_type),
                       avg(actual) FILTER (is_train) OVER (PARTITION BY target)) AS predicted
    FROM targets
)
SELECT target, count(*) AS test_rows, avg((actual - predicted) ** 2) AS mse, sqrt(mse) AS rmse,
       1 - mse / nullif(var_pop(actual), 0) AS r2
FROM predictions
WHERE NOT is_train AND predicted IS NOT NULL
GROUP BY target
