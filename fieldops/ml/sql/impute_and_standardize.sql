-- uses: build_features
WITH cells AS (
    SELECT channel, row_id, coalesce(requested_at < TIMESTAMP '2025-01-01', false) AS is_train,
           unnest(range(9)) AS feature,
           unnest([forecast_quarter, city_id, channel_id, type_id, subtype_id,
                   crew_orders_month, crew_orders_day, city_failed_month, city_failed_day]) AS x
    FROM build_features
), filled AS (
    SELECT *, avg(x) FILTER (is_train) OVER (PARTITION BY feature) AS mean FROM cells
), scaled AS (
    SELECT *, stddev_pop(coalesce(x, mean)) FILTER (is_train) OVER (PARTITION BY feature) AS deviation FROM filled
), vectors AS (
    SELECT channel, row_id, is_train,
           list((coalesce(x, mean) - mean) / if(deviation = 0, 1, deviation) ORDER BY feature) AS z
    FROM scaled
    GROUP BY ALL
)
SELECT channel, row_id, is_train, z[1] AS z_forecast_quarter, z[2] AS z_city_id, z[3] AS z_channel_id,
       z[4] AS z_type_id, z[5] AS z_subtype_id, z[6] AS z_crew_orders_month, z[7] AS z_crew_orders_day,
       z[8] AS z_city_failed_month, z[9] AS z_city_failed_day
FROM vectors
