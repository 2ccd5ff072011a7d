-- The unified visits that have a travel start, with their order's identity and their durations.
-- uses: unify_orders
SELECT *, CAST(travel_start AS DATE) AS visit_date,
       CAST(date_trunc('month', travel_start) AS DATE) AS month_start,
       channel || order_id AS any_order, if(outcome = 'NÃO EFETIVA', channel || order_id, NULL) AS failed_order,
       (epoch_us(travel_end) - epoch_us(travel_start)) / 6e7 AS travel_min,
       (epoch_us(work_end) - epoch_us(travel_start)) / 6e7 AS service_min
FROM unify_orders
WHERE travel_start IS NOT NULL
