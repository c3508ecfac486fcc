WITH last AS (
    SELECT ID_Encuesta,
           arg_max_null(N_Cliente, row_seq) AS N_Cliente,
           arg_max_null(NULLIF(Etapa, ''), row_seq) AS Etapa_raw,
           arg_max_null(NULLIF(Estado, ''), row_seq) AS Estado,
           count(*) AS n_rows
    FROM encuestas WHERE ID_Encuesta IS NOT NULL GROUP BY ID_Encuesta
)
SELECT ID_Encuesta, N_Cliente, Etapa_raw,
       CASE Etapa_raw
           WHEN 'Comercialización' THEN 'Comercializacion' WHEN 'comercializacion' THEN 'Comercializacion'
           WHEN 'Implementación' THEN 'Implementacion' WHEN 'implementacion' THEN 'Implementacion'
           WHEN 'incidente' THEN 'Incidente'
           WHEN 'Baja de Servicio' THEN 'Baja de servicio' WHEN 'baja de servicio' THEN 'Baja de servicio'
           WHEN 'Baja' THEN 'Baja de servicio'
           ELSE Etapa_raw END AS Etapa,
       Estado, n_rows, COALESCE(Estado = 'Respondida', false) AS answered
FROM last
