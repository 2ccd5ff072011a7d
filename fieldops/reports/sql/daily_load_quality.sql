-- uses: raw_orders
SELECT channel, CAST(loaded_at AS DATE) AS load_date, count(*) AS loaded_rows,
       count(*) FILTER (list_count(times) < 5) AS incomplete_rows,
       count(*) FILTER (loaded_at > list_max(times) + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (copy_no > 1) AS resent_rows
FROM (
    SELECT *, [requested_at, travel_start, travel_end, work_start, work_end] AS times,
           row_number() OVER (PARTITION BY channel, crew, order_ref, city, order_type, order_subtype, outcome,
               requested_at, travel_start, travel_end, work_start, work_end ORDER BY row_id) AS copy_no
    FROM raw_orders
)
GROUP BY ALL
