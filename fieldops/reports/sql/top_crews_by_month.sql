-- uses: dated_visits
SELECT channel, month_start, crew, count(DISTINCT order_id) AS effective_orders,
       CAST(rank() OVER (PARTITION BY channel, month_start ORDER BY effective_orders DESC) AS INTEGER) AS crew_rank
FROM dated_visits
WHERE outcome = 'EFETIVA' AND order_id IS NOT NULL
GROUP BY channel, month_start, crew
QUALIFY crew_rank <= 10
