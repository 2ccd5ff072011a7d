-- uses: conform_orders
WITH first_requests AS (
    FROM conform_orders
    WHERE city IS NOT NULL AND requested_at IS NOT NULL AND order_id <> 0
    QUALIFY row_number() OVER (PARTITION BY channel, order_id ORDER BY requested_at, row_id) = 1
)
SELECT channel, city, CAST(isodow(requested_at) - 1 AS INTEGER) AS request_weekday,
       CAST(hour(requested_at) AS INTEGER) AS request_hour, count(*) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY channel, city) AS city_share
FROM first_requests
GROUP BY channel, city, request_weekday, request_hour
