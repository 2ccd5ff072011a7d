-- uses: counted_visits
SELECT DISTINCT channel, city, visit_date, city_failed_day, city_failed_month
FROM counted_visits
WHERE city IS NOT NULL AND visit_date IS NOT NULL
