WITH raw AS (
    SELECT 'interacciones' AS source, Tipo_Interaccion AS raw_value, count(*) AS n_rows
    FROM interacciones GROUP BY Tipo_Interaccion
    UNION ALL
    SELECT 'encuestas' AS source, Etapa AS raw_value, count(*) AS n_rows
    FROM encuestas GROUP BY Etapa
),
mapped AS (
    SELECT source, raw_value, n_rows,
           CASE NULLIF(raw_value, '')
               WHEN 'Comercialización' THEN 'Comercializacion' WHEN 'comercializacion' THEN 'Comercializacion'
               WHEN 'Implementación' THEN 'Implementacion' WHEN 'implementacion' THEN 'Implementacion'
               WHEN 'incidente' THEN 'Incidente'
               WHEN 'Baja de Servicio' THEN 'Baja de servicio' WHEN 'baja de servicio' THEN 'Baja de servicio'
               WHEN 'Baja' THEN 'Baja de servicio'
               ELSE NULLIF(raw_value, '') END AS normalised
    FROM raw
)
SELECT source, raw_value, n_rows, normalised,
       COALESCE(normalised IN ('Comercializacion', 'Implementacion', 'Incidente'), false) AS pre_churn
FROM mapped
