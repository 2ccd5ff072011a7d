-- Between one start or end and the next, a crew is busy if any of its visits is open.
-- uses: conform_orders
WITH changes AS (
    SELECT crew, CAST(travel_start AS DATE) AS visit_date,
           unnest([travel_start, work_end]) AS moment, unnest([1, -1]) AS step
    FROM conform_orders
    WHERE crew IS NOT NULL AND travel_start < work_end
), stretches AS (
    SELECT crew, visit_date, moment, sum(step) OVER in_order AS open_visits,
           coalesce(epoch_us(lead(moment) OVER in_order) - epoch_us(moment), 0) AS micros
    FROM changes
    WINDOW in_order AS (PARTITION BY crew, visit_date ORDER BY moment)
)
SELECT crew, visit_date, min(moment) AS first_start, max(moment) AS last_end,
       sum(micros) FILTER (open_visits > 0) / 6e7 AS busy_min, sum(micros) FILTER (open_visits = 0) / 6e7 AS idle_min
FROM stretches
GROUP BY ALL
