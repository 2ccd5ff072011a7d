-- uses: build_features
WITH levels AS (
    SELECT DISTINCT unnest([1, 2, 3]) AS part, unnest([order_type, city, crew]) AS name
    FROM build_features
    WHERE requested_at < TIMESTAMP '2025-01-01'
), layout AS (
    SELECT part, name, CAST(row_number() OVER (ORDER BY part, name) - 1 AS INTEGER) AS place
    FROM (FROM levels QUALIFY name > min(name) OVER (PARTITION BY part))
)
SELECT channel, row_id, (SELECT CAST(count(*) AS INTEGER) FROM layout) AS vector_size,
       types.place AS type_position, cities.place AS city_position, crews.place AS crew_position
FROM build_features
LEFT JOIN layout AS types ON types.part = 1 AND types.name = order_type
LEFT JOIN layout AS cities ON cities.part = 2 AND cities.name = city
LEFT JOIN layout AS crews ON crews.part = 3 AND crews.name = crew
