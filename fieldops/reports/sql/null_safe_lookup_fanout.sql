-- uses: visit_labels, lookup_cells
WITH listings AS (SELECT dimension, label, count(*) AS n FROM lookup_cells GROUP BY ALL),
matches AS (
    SELECT channel, row_id, list(coalesce(n, 0) ORDER BY field_no) AS m
    FROM visit_labels AS v
    LEFT JOIN listings AS l ON v.dimension = l.dimension AND v.label IS NOT DISTINCT FROM l.label
    GROUP BY ALL
)
SELECT channel, row_id, m[1] AS crew_matches, m[2] AS city_matches, m[3] AS outcome_matches,
       m[4] AS type_matches, m[5] AS subtype_matches,
       m[1] * m[2] * m[3] * if(channel = 'EMERGENCIAL', greatest(m[4], 1), m[4]) * m[5] AS copies
FROM matches
