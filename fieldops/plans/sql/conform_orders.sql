-- uses: stage_orders
SELECT channel, row_id, regexp_replace(crew, '^PIR', 'PRI') AS crew,
       CASE WHEN channel = 'COMERCIAL' THEN TRY_CAST(order_ref AS BIGINT)
            WHEN regexp_full_match(head, '[+-]?\d+') THEN coalesce(TRY_CAST(head AS BIGINT), 0)
            WHEN regexp_full_match(head, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN coalesce(TRY_CAST(trunc(TRY_CAST(head AS DOUBLE)) AS BIGINT), 0)
            ELSE 0 END AS order_id,
       city, order_type, order_subtype, coalesce(outcome, 'EFETIVA') AS outcome,
       requested_at, travel_start, travel_end, work_start, work_end
FROM (SELECT *, trim(split_part(order_ref, '-', 1), E' \t\n\r\f' || chr(11)) AS head FROM stage_orders)
