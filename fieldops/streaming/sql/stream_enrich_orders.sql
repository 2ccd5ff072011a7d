-- uses: unify_orders
SELECT * EXCLUDE (crew_orders_month, crew_orders_day, city_failed_month, city_failed_day) FROM unify_orders
