-- uses: lookup_cells
SELECT dimension, sheet_row, label, label_id,
       row_number() OVER (PARTITION BY dimension, label ORDER BY sheet_row) = 1 AS is_first
FROM lookup_cells
WHERE label IS NOT NULL
