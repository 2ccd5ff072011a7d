-- uses: build_features
WITH sizes AS (
    SELECT channel, outcome_id, count(*) AS rows_before FROM build_features WHERE in_horizon GROUP BY ALL
), balanced AS (
    SELECT channel, min(rows_before) AS quota FROM sizes WHERE outcome_id IN (0, 1) GROUP BY ALL HAVING count(*) = 2
)
SELECT channel, outcome_id, rows_before,
       CASE WHEN quota IS NULL THEN rows_before WHEN outcome_id IN (0, 1) THEN quota ELSE 0 END AS rows_after,
       CAST(row_number() OVER (PARTITION BY channel ORDER BY rows_before DESC, outcome_id) AS INTEGER) AS size_rank
FROM sizes LEFT JOIN balanced USING (channel)
