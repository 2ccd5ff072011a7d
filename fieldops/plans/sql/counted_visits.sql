-- Every conformed visit with its repaired times and the four counts, before the lookups.
-- uses: conform_orders, repair_timeline
SELECT * EXCLUDE (failed_id),
       if(crew IS NULL OR visit_date IS NULL, NULL, count(DISTINCT order_id) OVER crew_month) AS crew_orders_month,
       if(crew IS NULL OR visit_date IS NULL, NULL, count(DISTINCT order_id) OVER crew_day) AS crew_orders_day,
       if(city IS NULL OR visit_date IS NULL, 0, count(DISTINCT failed_id) OVER city_month) AS city_failed_month,
       if(city IS NULL OR visit_date IS NULL, 0, count(DISTINCT failed_id) OVER city_day) AS city_failed_day
FROM (
    SELECT t.*, crew, order_id, city, order_type, order_subtype, outcome,
           CAST(t.travel_start AS DATE) AS visit_date, if(outcome = 'NÃO EFETIVA', order_id, NULL) AS failed_id
    FROM conform_orders JOIN repair_timeline AS t USING (channel, row_id)
)
WINDOW crew_month AS (PARTITION BY channel, crew, date_trunc('month', visit_date)),
       crew_day AS (PARTITION BY channel, crew, visit_date),
       city_month AS (PARTITION BY channel, city, date_trunc('month', visit_date)),
       city_day AS (PARTITION BY channel, city, visit_date)
