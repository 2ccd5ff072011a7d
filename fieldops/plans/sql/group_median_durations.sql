-- uses: build_features
SELECT channel, row_id, crew, city,
       coalesce(CAST(round_even(service_min, 0) AS BIGINT), -1) AS service_min_rounded,
       median(service_min) OVER (PARTITION BY crew) AS crew_median_min,
       median(service_min) OVER (PARTITION BY city) AS city_median_min
FROM build_features
