-- uses: unify_orders
SELECT *,
       (epoch_us(work_end) - epoch_us(travel_start)) / 6e7 AS service_min,
       (epoch_us(work_end) - epoch_us(work_start)) / 6e7 AS work_min,
       (epoch_us(travel_end) - epoch_us(travel_start)) / 6e7 AS travel_min,
       CAST(isodow(requested_at) - 1 AS INTEGER) AS request_weekday,
       CAST(month(requested_at) AS INTEGER) AS request_month,
       CAST(isodow(travel_start) - 1 AS INTEGER) AS travel_start_weekday,
       CAST(month(travel_start) AS INTEGER) AS travel_start_month,
       CAST(isodow(travel_end) - 1 AS INTEGER) AS travel_end_weekday,
       CAST(month(travel_end) AS INTEGER) AS travel_end_month,
       requested_at + INTERVAL 3 MONTH AS forecast_at,
       CAST((year(forecast_at) - 1970) * 4 + quarter(forecast_at) - 1 AS INTEGER) AS forecast_quarter,
       coalesce(requested_at < TIMESTAMP '2025-04-01', false) AS in_horizon,
       CAST(dense_rank() OVER (ORDER BY city) - 1 AS INTEGER) AS city_code
FROM unify_orders
WHERE response_min <= if(channel = 'COMERCIAL', 7200, 1440) AND travel_min <= 120
