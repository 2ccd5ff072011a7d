-- The multiplied rows are really built here, and then counted.
-- uses: counted_visits, lookup_cells
SELECT row_id, crew, order_id, city, order_type, order_subtype, outcome,
       requested_at, travel_start, travel_end, work_start, work_end,
       crews.label_id AS crew_id, cities.label_id AS city_id, outcomes.label_id AS outcome_id,
       types.label_id AS type_id, subtypes.label_id AS subtype_id,
       crew_orders_month, crew_orders_day, city_failed_month, city_failed_day, response_min,
       channel, CAST(if(channel = 'COMERCIAL', 1001, 1002) AS BIGINT) AS channel_id, count(*) AS copies
FROM counted_visits
JOIN lookup_cells AS crews ON crews.dimension = 'prefixo' AND crews.label IS NOT DISTINCT FROM crew
JOIN lookup_cells AS cities ON cities.dimension = 'municipio' AND cities.label IS NOT DISTINCT FROM city
JOIN lookup_cells AS outcomes ON outcomes.dimension = 'efetividade' AND outcomes.label IS NOT DISTINCT FROM outcome
JOIN lookup_cells AS subtypes ON subtypes.label IS NOT DISTINCT FROM order_subtype
    AND subtypes.dimension = if(channel = 'COMERCIAL', 'subtipo_servico_comercial', 'motivo_reclamacao_emergencia')
LEFT JOIN lookup_cells AS types ON types.label IS NOT DISTINCT FROM order_type
    AND types.dimension = if(channel = 'COMERCIAL', 'tipo_servico_comercial', 'causa')
WHERE channel = 'EMERGENCIAL' OR types.label_id IS NOT NULL
GROUP BY ALL
