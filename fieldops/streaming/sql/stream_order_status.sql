-- uses: conform_orders
SELECT channel, order_id, count(*) OVER same_order AS visits,
       min(requested_at) OVER same_order AS first_requested_at, row_id AS last_row_id,
       crew AS last_crew, city AS last_city, outcome AS last_outcome, travel_start AS last_travel_start
FROM conform_orders
WHERE order_id <> 0
WINDOW same_order AS (PARTITION BY channel, order_id)
QUALIFY row_number() OVER (PARTITION BY channel, order_id ORDER BY travel_start DESC NULLS LAST, row_id DESC) = 1
