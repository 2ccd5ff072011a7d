-- uses: counted_visits
SELECT channel, crew, visit_date, count(*) AS visits, crew_orders_day, crew_orders_month
FROM counted_visits
WHERE crew IS NOT NULL AND visit_date IS NOT NULL
GROUP BY ALL
