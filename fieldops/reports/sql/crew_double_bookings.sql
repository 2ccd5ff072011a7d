-- uses: conform_orders
SELECT *, (epoch_us(least(work_end, busy_until)) - epoch_us(travel_start)) / 6e7 AS overlap_min
FROM (
    SELECT *, max(work_end) OVER (PARTITION BY crew ORDER BY travel_start, work_end
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM (SELECT DISTINCT crew, travel_start, work_end FROM conform_orders)
    WHERE crew IS NOT NULL AND travel_start < work_end
)
WHERE travel_start < busy_until
