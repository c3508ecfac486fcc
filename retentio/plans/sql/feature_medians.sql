WITH
-- include: features
,
long AS (
    UNPIVOT (SELECT Antiguedad_Anios, NPS_Promedio, NPS_Minimo, NPS_Maximo, NPS_Ultimo, NPS_Std,
                    NPS_Come, NPS_Impl, NPS_Inci, CSAT_Promedio, CSAT_Minimo, CSAT_PctPos, CSAT_Come,
                    CSAT_Impl, CSAT_Inci, N_Incidentes, N_Total, Tiempo_Prom, Tiempo_Max, Pct_Fuera_SLA,
                    Ratio_Incidentes, Tasa_Respuesta FROM unfilled)
    ON COLUMNS(*) INTO NAME feature VALUE v
)
SELECT feature, median(v)::DOUBLE AS median, count(v) AS n_values FROM long GROUP BY feature
