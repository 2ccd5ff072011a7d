-- Both order sheets as loaded, under the shared column names.
SELECT 'COMERCIAL' AS channel, row_id, prefixo AS crew, CAST(ss_numero AS VARCHAR) AS order_ref,
       municipio AS city, tipo_servico AS order_type, subtipo_servico AS order_subtype,
       efetividade_visita AS outcome, data_solicitacao AS requested_at,
       inicio_deslocamento AS travel_start, fim_deslocamento AS travel_end,
       inicio_execucao AS work_start, fim_execucao AS work_end, loaded_at
FROM commercial_orders
UNION ALL
SELECT 'EMERGENCIAL', row_id, prefixo, ocorrencia, municipio, causa, motivo_reclamacao, efetividade,
       data_abertura, inicio_deslocamento, fim_deslocamento, inicio_execucao, fim_execucao, loaded_at
FROM emergency_orders
