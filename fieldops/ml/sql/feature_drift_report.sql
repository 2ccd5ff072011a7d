-- uses: build_features
WITH cells AS (
    SELECT channel, requested_at < TIMESTAMP '2025-01-01' AS trains, date_trunc('month', requested_at)::DATE AS own_month,
           unnest(['crew_orders_month', 'crew_orders_day', 'city_failed_month', 'city_failed_day', 'response_min',
                   'service_min', 'travel_min', 'crew_id', 'city_id', 'type_id', 'subtype_id', 'outcome_id']) AS feature,
           unnest([crew_orders_month, crew_orders_day, city_failed_month, city_failed_day, response_min,
                   service_min, travel_min, crew_id, city_id, type_id, subtype_id, outcome_id]) AS value
    FROM build_features WHERE requested_at IS NOT NULL
), counted AS (
    SELECT channel, month_start, feature, value, count_if(trains) AS a, count_if(NOT trains) AS b
    FROM cells JOIN (SELECT DISTINCT channel, own_month AS month_start FROM cells WHERE NOT trains) USING (channel)
    WHERE trains OR own_month = month_start GROUP BY ALL
), shares AS (
    SELECT *, sum(a) OVER whole::BIGINT AS train_rows, sum(b) OVER whole::BIGINT AS month_rows,
           sum(a) OVER rising AS a_below, sum(b) OVER rising AS b_below
    FROM counted WINDOW whole AS (PARTITION BY channel, month_start, feature), rising AS (whole ORDER BY value)
)
SELECT channel, month_start, feature, if(ends_with(feature, '_id'), 'total_variation', 'ks') AS measure, train_rows, month_rows,
       if(ends_with(feature, '_id'), sum(abs(a / train_rows - b / month_rows)) / 2,
          max(abs(a_below / train_rows - b_below / month_rows))) AS drift
FROM shares WHERE train_rows > 0 GROUP BY channel, month_start, feature, train_rows, month_rows
