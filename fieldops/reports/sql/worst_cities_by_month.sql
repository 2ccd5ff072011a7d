-- uses: city_month_kpis
SELECT channel, month_start, city, order_count, failed_orders, failure_rate,
       CAST(rank() OVER (PARTITION BY channel, month_start ORDER BY failure_rate DESC) AS INTEGER) AS city_rank
FROM city_month_kpis
WHERE order_count >= 5 AND failed_orders >= 1
QUALIFY city_rank <= 10
