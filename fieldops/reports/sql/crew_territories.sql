-- uses: unify_orders
WITH RECURSIVE pairs AS (
    SELECT crew, city, count(*) AS visits FROM unify_orders GROUP BY ALL
), links AS (
    SELECT crew, city FROM pairs
    QUALIFY row_number() OVER (PARTITION BY crew ORDER BY visits DESC, city) <= 2
         OR row_number() OVER (PARTITION BY city ORDER BY visits DESC, crew) = 1
), reach AS (
    SELECT DISTINCT city, city AS reached FROM links
    UNION
    SELECT reach.city, b.city FROM reach JOIN links AS a ON reached = a.city JOIN links AS b ON a.crew = b.crew
), members AS (
    SELECT city, min(reached) AS territory, count(*) AS territory_cities FROM reach GROUP BY city
)
SELECT city, territory, territory_cities, territory_crews, territory_visits
FROM members
JOIN (SELECT territory, count(DISTINCT crew) AS territory_crews FROM members JOIN links USING (city) GROUP BY ALL)
    USING (territory)
JOIN (SELECT territory, count(*) AS territory_visits FROM members JOIN unify_orders USING (city) GROUP BY ALL)
    USING (territory)
