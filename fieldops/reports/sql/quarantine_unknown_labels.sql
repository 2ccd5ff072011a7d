-- uses: visit_labels, split_lookup_sheet
WITH failures AS (
    SELECT channel, row_id, string_agg(field, ',' ORDER BY field_no) AS failed_fields
    FROM visit_labels ANTI JOIN split_lookup_sheet USING (dimension, label)
    WHERE dimension <> 'causa'
    GROUP BY ALL
)
SELECT channel, row_id, crew, order_id, city, order_type, order_subtype, outcome, failed_fields
FROM conform_orders JOIN failures USING (channel, row_id)
