-- uses: unify_orders
SELECT channel, city,
       CAST(row_number() OVER (PARTITION BY channel, city ORDER BY response_min DESC, row_id) AS INTEGER) AS wait_rank,
       row_id, order_id, crew, requested_at, response_min
FROM unify_orders
SEMI JOIN (FROM raw_orders WHERE requested_at IS NOT NULL AND travel_start IS NOT NULL) USING (channel, row_id)
QUALIFY wait_rank <= 5
