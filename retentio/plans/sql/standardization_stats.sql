WITH
-- include: features
,
model_input AS (
    SELECT COALESCE(NPS_Promedio, 0) AS NPS_Promedio, COALESCE(NPS_Minimo, 0) AS NPS_Minimo,
           COALESCE(NPS_Maximo, 0) AS NPS_Maximo, COALESCE(NPS_Ultimo, 0) AS NPS_Ultimo,
           COALESCE(NPS_Std, 0) AS NPS_Std, COALESCE(CSAT_Promedio, 0) AS CSAT_Promedio,
           COALESCE(CSAT_Minimo, 0) AS CSAT_Minimo, COALESCE(CSAT_PctPos, 0) AS CSAT_PctPos,
           COALESCE(NPS_Come, 0) AS NPS_Come, COALESCE(NPS_Impl, 0) AS NPS_Impl,
           COALESCE(NPS_Inci, 0) AS NPS_Inci, COALESCE(CSAT_Come, 0) AS CSAT_Come,
           COALESCE(CSAT_Impl, 0) AS CSAT_Impl, COALESCE(CSAT_Inci, 0) AS CSAT_Inci,
           COALESCE(N_Incidentes, 0) AS N_Incidentes, COALESCE(Ratio_Incidentes, 0) AS Ratio_Incidentes,
           COALESCE(Tiempo_Prom, 0) AS Tiempo_Prom, COALESCE(Tiempo_Max, 0) AS Tiempo_Max,
           COALESCE(Pct_Fuera_SLA, 0) AS Pct_Fuera_SLA, COALESCE(Tasa_Respuesta, 0) AS Tasa_Respuesta,
           COALESCE(Antiguedad_Anios, 0) AS Antiguedad_Anios, Seg_PYME::DOUBLE AS Seg_PYME
    FROM features
),
long AS (
    UNPIVOT model_input ON COLUMNS(*) INTO NAME feature VALUE v
),
positions AS (
    SELECT * FROM (VALUES
        ('NPS_Promedio', 1), ('NPS_Minimo', 2), ('NPS_Maximo', 3), ('NPS_Ultimo', 4), ('NPS_Std', 5),
        ('CSAT_Promedio', 6), ('CSAT_Minimo', 7), ('CSAT_PctPos', 8), ('NPS_Come', 9), ('NPS_Impl', 10),
        ('NPS_Inci', 11), ('CSAT_Come', 12), ('CSAT_Impl', 13), ('CSAT_Inci', 14), ('N_Incidentes', 15),
        ('Ratio_Incidentes', 16), ('Tiempo_Prom', 17), ('Tiempo_Max', 18), ('Pct_Fuera_SLA', 19),
        ('Tasa_Respuesta', 20), ('Antiguedad_Anios', 21), ('Seg_PYME', 22)) t(feature, position)
)
SELECT l.feature, p.position::INTEGER AS position, avg(v::DOUBLE) AS mean, stddev_pop(v::DOUBLE) AS sd
FROM long l JOIN positions p USING (feature)
GROUP BY l.feature, p.position
