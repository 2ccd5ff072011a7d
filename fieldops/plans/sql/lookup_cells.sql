-- The lookup sheet in long form, padding included. typed_id is null where the id cannot be read.
WITH cells AS (
    SELECT dimension, sheet_row, label, trim(id_text, E' \t\n\r\f' || chr(11)) AS id_text
    FROM lookup_sheet UNPIVOT INCLUDE NULLS ((id_text, label) FOR dimension IN (
        (id_prefixo, prefixo) AS prefixo,
        (id_municipio, municipio) AS municipio,
        (id_efetividade, efetividade) AS efetividade,
        (id_tipo_servico_comercial, tipo_servico_comercial) AS tipo_servico_comercial,
        (id_subtipo_servico_comercial, subtipo_servico_comercial) AS subtipo_servico_comercial,
        (id_motivo_reclamacao_emergencia, motivo_reclamacao_emergencia) AS motivo_reclamacao_emergencia,
        (id_causa, causa) AS causa,
        (id_placa, placa) AS placa,
        (id_tipo_equipe, tipo_equipe) AS tipo_equipe,
        (id_perfil, perfil) AS perfil,
        (id_tipo, tipo) AS tipo))
)
SELECT dimension, sheet_row, label,
       CASE WHEN regexp_full_match(id_text, '[+-]?\d+') THEN TRY_CAST(id_text AS BIGINT)
            WHEN regexp_full_match(id_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(trunc(TRY_CAST(id_text AS DOUBLE)) AS BIGINT) END AS typed_id,
       coalesce(typed_id, 0) AS label_id
FROM cells
