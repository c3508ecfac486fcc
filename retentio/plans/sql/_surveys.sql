survey_rows AS (
    SELECT ID_Encuesta, N_Cliente, NULLIF(Estado, '') AS Estado,
           CASE NULLIF(Etapa, '')
               WHEN 'Comercialización' THEN 'Comercializacion' WHEN 'comercializacion' THEN 'Comercializacion'
               WHEN 'Implementación' THEN 'Implementacion' WHEN 'implementacion' THEN 'Implementacion'
               WHEN 'incidente' THEN 'Incidente'
               WHEN 'Baja de Servicio' THEN 'Baja de servicio' WHEN 'baja de servicio' THEN 'Baja de servicio'
               WHEN 'Baja' THEN 'Baja de servicio'
               ELSE NULLIF(Etapa, '') END AS stage
    FROM encuestas
)
