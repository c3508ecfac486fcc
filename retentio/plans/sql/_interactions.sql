inter_rows AS (
    SELECT N_Cliente,
           CASE NULLIF(Tipo_Interaccion, '')
               WHEN 'Comercialización' THEN 'Comercializacion' WHEN 'comercializacion' THEN 'Comercializacion'
               WHEN 'Implementación' THEN 'Implementacion' WHEN 'implementacion' THEN 'Implementacion'
               WHEN 'incidente' THEN 'Incidente'
               WHEN 'Baja de Servicio' THEN 'Baja de servicio' WHEN 'baja de servicio' THEN 'Baja de servicio'
               WHEN 'Baja' THEN 'Baja de servicio'
               ELSE NULLIF(Tipo_Interaccion, '') END AS stage,
           CASE WHEN regexp_full_match(trim(NULLIF(Tiempo_Resolucion_Horas, '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(trim(Tiempo_Resolucion_Horas) AS DOUBLE))
                THEN TRY_CAST(trim(Tiempo_Resolucion_Horas) AS DOUBLE) END AS hours
    FROM interacciones
),
inter_pre AS (
    SELECT * FROM inter_rows WHERE stage IN ('Comercializacion', 'Implementacion', 'Incidente')
)
