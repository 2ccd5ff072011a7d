-- uses: conform_orders
WITH requests AS (
    SELECT city, order_id, requested_at,
           requested_at > lag(requested_at) OVER (PARTITION BY city ORDER BY requested_at) + INTERVAL 60 MINUTE
               AS after_gap
    FROM conform_orders
    WHERE channel = 'EMERGENCIAL' AND city IS NOT NULL AND requested_at IS NOT NULL AND order_id <> 0
)
SELECT city, min(requested_at) AS burst_start, max(requested_at) AS burst_end,
       count(DISTINCT order_id) AS order_count, count(*) AS visits
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY city ORDER BY requested_at) AS burst FROM requests)
GROUP BY city, burst
HAVING order_count >= 3
