-- uses: conform_orders
WITH traced AS (
    SELECT channel, order_id, travel_start, outcome, first_value(travel_start) OVER by_start AS first_start,
           first_value(order_type) OVER by_start AS first_type,
           first_value(outcome) OVER by_start = 'NÃO EFETIVA' AS failed
    FROM conform_orders
    WHERE travel_start IS NOT NULL AND order_type IS NOT NULL AND order_id <> 0
    WINDOW by_start AS (PARTITION BY channel, order_id ORDER BY travel_start, row_id)
), histories AS (
    SELECT channel, order_id, first_type, failed, bool_or(travel_start > first_start) AS came_back,
           min(epoch_us(travel_start) - epoch_us(first_start))
               FILTER (failed AND outcome = 'EFETIVA' AND travel_start > first_start) / 3.6e9 AS hours
    FROM traced
    GROUP BY ALL
)
SELECT channel, first_type AS order_type, count(*) AS order_count, count(*) FILTER (came_back) AS revisited,
       count(*) FILTER (failed) AS first_failed, count(hours) AS recovered, avg(hours) AS mean_recovery_hours
FROM histories
GROUP BY ALL
