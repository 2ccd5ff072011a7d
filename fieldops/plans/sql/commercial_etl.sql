-- uses: unify_orders
SELECT * EXCLUDE (channel, channel_id) FROM unify_orders WHERE channel = 'COMERCIAL'
