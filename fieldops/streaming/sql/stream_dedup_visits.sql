-- uses: raw_orders
SELECT DISTINCT * EXCLUDE (row_id, loaded_at) FROM raw_orders
