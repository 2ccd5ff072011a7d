-- uses: lookup_cells
SELECT dimension, count(label) AS entries, count(*) - count(label) AS blank_rows,
       count(DISTINCT label) FILTER (listings > 1) AS repeated_labels,
       count(DISTINCT label) FILTER (ids_of_label > 1) AS conflicting_labels,
       count(DISTINCT label_id) FILTER (labels_of_id > 1) AS shared_ids,
       count(label) FILTER (typed_id IS NULL) AS bad_ids
FROM (
    SELECT *, count(*) OVER (PARTITION BY dimension, label) AS listings,
           count(DISTINCT label_id) OVER (PARTITION BY dimension, label) AS ids_of_label,
           count(DISTINCT label) OVER (PARTITION BY dimension, label_id) AS labels_of_id
    FROM lookup_cells
)
GROUP BY dimension
