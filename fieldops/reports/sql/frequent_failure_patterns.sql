-- uses: conform_orders
SELECT channel, city, order_type, CAST(sum(count(*)) OVER () AS BIGINT) AS total_failed, count(*) AS approx_failed
FROM conform_orders
WHERE outcome = 'NÃO EFETIVA' AND city IS NOT NULL AND order_type IS NOT NULL
GROUP BY channel, city, order_type
QUALIFY approx_failed >= 0.002 * total_failed
