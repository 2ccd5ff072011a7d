-- uses: city_map_layer
WITH RECURSIVE hot AS (
    SELECT feature_id, city, failure_rate, TRY_CAST(geojson AS JSON) AS shape
    FROM city_map_layer
    WHERE failure_rate > (SELECT median(failure_rate) FROM city_profiles)
), vertices AS (
    SELECT feature_id, unnest(flatten(CASE shape ->> 'type'
        WHEN 'Polygon' THEN TRY_CAST(shape -> 'coordinates' AS DOUBLE[][][])
        WHEN 'MultiPolygon' THEN flatten(TRY_CAST(shape -> 'coordinates' AS DOUBLE[][][][])) END)) AS point
    FROM hot
), neighbours AS (
    SELECT DISTINCT a.feature_id AS here, b.feature_id AS there
    FROM vertices AS a JOIN vertices AS b ON a.point[1] = b.point[1] AND a.point[2] = b.point[2]
), reach AS (
    SELECT feature_id, feature_id AS reached FROM hot
    UNION
    SELECT feature_id, there FROM reach JOIN neighbours ON reached = here
)
SELECT feature_id, city, failure_rate, min(reached) AS hotspot_id, count(*) AS hotspot_size
FROM hot JOIN reach USING (feature_id)
GROUP BY ALL
