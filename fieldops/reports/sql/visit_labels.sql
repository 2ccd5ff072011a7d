-- The five labels of every conformed visit, each with the lookup list that resolves it.
-- uses: conform_orders
SELECT channel, row_id,
       unnest([1, 2, 3, 4, 5]) AS field_no,
       unnest(['crew', 'city', 'outcome', 'order_type', 'order_subtype']) AS field,
       unnest([crew, city, outcome, order_type, order_subtype]) AS label,
       unnest(['prefixo', 'municipio', 'efetividade'] || if(channel = 'COMERCIAL',
           ['tipo_servico_comercial', 'subtipo_servico_comercial'],
           ['causa', 'motivo_reclamacao_emergencia'])) AS dimension
FROM conform_orders
