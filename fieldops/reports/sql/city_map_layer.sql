-- uses: city_profiles
SELECT feature_id, city_name, geojson, city, coalesce(order_count, 0) AS order_count,
       failure_rate, mean_response_min, mean_travel_min, mean_service_min
FROM city_boundaries
LEFT JOIN city_profiles
    ON regexp_replace(upper(strip_accents(city_name)), ' - GO$', '')
     = regexp_replace(upper(strip_accents(city)), ' - GO$', '')
QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY city) = 1
