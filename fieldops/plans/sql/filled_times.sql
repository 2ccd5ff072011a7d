-- Every visit's times as recorded and as filled, before any end is raised.
-- uses: raw_orders
WITH lags AS (
    SELECT channel, CAST(sum(lag) // count(lag) AS BIGINT) AS mean_lag_us
    FROM (SELECT channel, epoch_us(travel_start) - epoch_us(requested_at) AS lag FROM raw_orders)
    GROUP BY channel
)
SELECT channel, row_id, mean_lag_us, requested_at, travel_start, travel_end, work_start, work_end,
       coalesce(travel_start, requested_at + to_microseconds(mean_lag_us)) AS new_travel_start,
       coalesce(travel_end, new_travel_start + INTERVAL 1 HOUR) AS new_travel_end,
       coalesce(work_start, new_travel_end) AS new_work_start,
       coalesce(work_end, new_work_start + INTERVAL 1 HOUR) AS new_work_end
FROM raw_orders JOIN lags USING (channel)
