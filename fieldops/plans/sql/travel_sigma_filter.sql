-- uses: build_features
SELECT channel, row_id, travel_min,
       avg(travel_min) OVER () AS mean_min, stddev_samp(travel_min) OVER () AS stddev_min
FROM build_features
QUALIFY stddev_min > 0 AND travel_min < mean_min + 2 * stddev_min
