q_last AS (
    SELECT ID_Pregunta, arg_max_null(NULLIF(Tipo_Metrica, ''), row_seq) AS Tipo_Metrica
    FROM preguntas WHERE ID_Pregunta IS NOT NULL GROUP BY ID_Pregunta
),
s_last AS (
    SELECT ID_Encuesta, arg_max_null(NULLIF(Etapa, ''), row_seq) AS Etapa_raw
    FROM encuestas WHERE ID_Encuesta IS NOT NULL GROUP BY ID_Encuesta
),
answers_raw AS (
    SELECT r.row_seq, r.N_Cliente, r.ID_Encuesta, r.ID_Pregunta, q.Tipo_Metrica,
           CASE s.Etapa_raw
               WHEN 'Comercialización' THEN 'Comercializacion' WHEN 'comercializacion' THEN 'Comercializacion'
               WHEN 'Implementación' THEN 'Implementacion' WHEN 'implementacion' THEN 'Implementacion'
               WHEN 'incidente' THEN 'Incidente'
               WHEN 'Baja de Servicio' THEN 'Baja de servicio' WHEN 'baja de servicio' THEN 'Baja de servicio'
               WHEN 'Baja' THEN 'Baja de servicio'
               ELSE s.Etapa_raw END AS Etapa,
           NULLIF(r.Respuesta, '') AS Respuesta_text,
           r.Marca_Temporal
    FROM respuestas r
    LEFT JOIN q_last q ON r.ID_Pregunta = q.ID_Pregunta
    LEFT JOIN s_last s ON r.ID_Encuesta = s.ID_Encuesta
),
answers_num AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(Respuesta_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(trim(Respuesta_text) AS DOUBLE))
                THEN TRY_CAST(trim(Respuesta_text) AS DOUBLE) END AS Score
    FROM answers_raw
),
responses AS (
    SELECT row_seq, N_Cliente, ID_Encuesta, ID_Pregunta, Tipo_Metrica, Etapa, Score,
           CASE WHEN Score IS NULL THEN NULL WHEN Score >= 4 THEN 1 ELSE 0 END AS Pos,
           COALESCE(Etapa IN ('Comercializacion', 'Implementacion', 'Incidente'), false) AS pre_churn,
           Marca_Temporal, Respuesta_text
    FROM answers_num
)
