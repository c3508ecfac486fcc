WITH once AS (
    SELECT N_Cliente, Marca_Temporal AS happened, NULLIF(Tipo_Interaccion, '') AS kind, min(row_seq) AS row_seq
    FROM interacciones
    GROUP BY N_Cliente, Marca_Temporal, NULLIF(Tipo_Interaccion, ''), NULLIF(Tiempo_Resolucion_Horas, '')
),
staged AS (
    SELECT * EXCLUDE (kind),
           CASE kind
               WHEN 'Comercialización' THEN 'Comercializacion' WHEN 'comercializacion' THEN 'Comercializacion'
               WHEN 'Implementación' THEN 'Implementacion' WHEN 'implementacion' THEN 'Implementacion'
               WHEN 'incidente' THEN 'Incidente'
               WHEN 'Baja de Servicio' THEN 'Baja de servicio' WHEN 'baja de servicio' THEN 'Baja de servicio'
               WHEN 'Baja' THEN 'Baja de servicio' ELSE kind END AS stage
    FROM once WHERE N_Cliente IS NOT NULL AND happened IS NOT NULL
),
followed AS (
    SELECT stage, happened, lead(stage) OVER later AS next_stage, lead(happened) OVER later AS next_happened
    FROM staged WHERE stage IN ('Comercializacion', 'Implementacion', 'Incidente', 'Baja de servicio')
    WINDOW later AS (PARTITION BY N_Cliente ORDER BY happened, row_seq)
),
pairs AS (
    SELECT stage, coalesce(next_stage, 'ninguna') AS next_stage, count(*) AS n,
           avg(epoch_us(next_happened) - epoch_us(happened)) / 3.6e9 AS mean_hours
    FROM followed
    GROUP BY 1, 2
)
SELECT stage, next_stage, n, n * 100::DOUBLE / sum(n) OVER (PARTITION BY stage) AS share, mean_hours
FROM pairs
