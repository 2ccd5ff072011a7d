-- uses: raw_orders, travel_sigma_filter
WITH passed AS (
    SELECT channel, 1 AS stage_no FROM raw_orders
    UNION ALL SELECT channel, 2 FROM unify_orders
    UNION ALL SELECT channel, 3 FROM unify_orders WHERE response_min <= if(channel = 'COMERCIAL', 7200, 1440)
    UNION ALL SELECT channel, 4 FROM build_features
    UNION ALL SELECT channel, 5 FROM travel_sigma_filter
), stages AS (
    SELECT unnest(['COMERCIAL', 'EMERGENCIAL']) AS channel, stage_no, stage
    FROM (VALUES (1, 'raw'), (2, 'lookups'), (3, 'response_cap'), (4, 'travel_cap'), (5, 'travel_sigma'))
        AS names (stage_no, stage)
)
SELECT *, coalesce(lag(rows_left) OVER (PARTITION BY channel ORDER BY stage_no) - rows_left, 0) AS rows_lost
FROM (
    SELECT channel, stage_no, stage, count(passed.channel) AS rows_left
    FROM stages LEFT JOIN passed USING (channel, stage_no)
    GROUP BY ALL
)
