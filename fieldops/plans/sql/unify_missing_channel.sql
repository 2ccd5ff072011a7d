-- uses: unify_orders
SELECT * FROM unify_orders WHERE channel = 'COMERCIAL'
