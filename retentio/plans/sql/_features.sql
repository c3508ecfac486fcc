-- include: responses
,
-- include: interactions
,
-- include: surveys
,
sat AS (
    SELECT N_Cliente,
           avg(Score) FILTER (WHERE Tipo_Metrica = 'NPS') AS NPS_Promedio,
           min(Score) FILTER (WHERE Tipo_Metrica = 'NPS') AS NPS_Minimo,
           max(Score) FILTER (WHERE Tipo_Metrica = 'NPS') AS NPS_Maximo,
           arg_max(Score, row_seq) FILTER (WHERE Tipo_Metrica = 'NPS' AND Score IS NOT NULL) AS NPS_Ultimo,
           stddev_samp(Score) FILTER (WHERE Tipo_Metrica = 'NPS') AS NPS_Std,
           avg(Score) FILTER (WHERE Tipo_Metrica = 'NPS' AND Etapa = 'Comercializacion') AS NPS_Come,
           avg(Score) FILTER (WHERE Tipo_Metrica = 'NPS' AND Etapa = 'Implementacion') AS NPS_Impl,
           avg(Score) FILTER (WHERE Tipo_Metrica = 'NPS' AND Etapa = 'Incidente') AS NPS_Inci,
           avg(Score) FILTER (WHERE Tipo_Metrica = 'CSAT') AS CSAT_Promedio,
           min(Score) FILTER (WHERE Tipo_Metrica = 'CSAT') AS CSAT_Minimo,
           round_even(avg(Pos) FILTER (WHERE Tipo_Metrica = 'CSAT') * 100::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE AS CSAT_PctPos,
           avg(Score) FILTER (WHERE Tipo_Metrica = 'CSAT' AND Etapa = 'Comercializacion') AS CSAT_Come,
           avg(Score) FILTER (WHERE Tipo_Metrica = 'CSAT' AND Etapa = 'Implementacion') AS CSAT_Impl,
           avg(Score) FILTER (WHERE Tipo_Metrica = 'CSAT' AND Etapa = 'Incidente') AS CSAT_Inci
    FROM responses
    WHERE pre_churn AND Tipo_Metrica IN ('NPS', 'CSAT') AND N_Cliente IS NOT NULL
    GROUP BY N_Cliente
),
inter AS (
    SELECT N_Cliente,
           (count(*) FILTER (WHERE stage = 'Incidente'))::DOUBLE AS N_Incidentes,
           count(*)::DOUBLE AS N_Total,
           avg(hours) AS Tiempo_Prom,
           max(hours) AS Tiempo_Max,
           round_even((count(*) FILTER (WHERE hours > 48))::DOUBLE / count(*)::DOUBLE * 100::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE AS Pct_Fuera_SLA,
           (count(*) FILTER (WHERE stage = 'Incidente'))::DOUBLE / (count(*)::DOUBLE + 1::DOUBLE) AS Ratio_Incidentes
    FROM inter_pre WHERE N_Cliente IS NOT NULL
    GROUP BY N_Cliente
),
rate AS (
    SELECT N_Cliente,
           round_even((count(*) FILTER (WHERE Estado = 'Respondida'))::DOUBLE / count(*)::DOUBLE * 100::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE AS Tasa_Respuesta
    FROM survey_rows
    WHERE N_Cliente IS NOT NULL AND stage IN ('Comercializacion', 'Implementacion', 'Incidente')
    GROUP BY N_Cliente
),
base AS (
    SELECT row_seq, N_Cliente, NULLIF(Estado_Cliente, '') AS Estado_Cliente,
           NULLIF(Razon_Social, '') AS Razon_Social, NULLIF(Segmento, '') AS Segmento,
           NULLIF(Industria, '') AS Industria,
           CASE WHEN regexp_full_match(trim(NULLIF(Antiguedad_Anios, '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(trim(Antiguedad_Anios) AS DOUBLE))
                THEN TRY_CAST(trim(Antiguedad_Anios) AS DOUBLE) END AS Antiguedad_Anios,
           CASE WHEN Estado_Cliente = 'Inactivo' THEN 1 ELSE 0 END::INTEGER AS Churn,
           CASE WHEN Segmento = 'PYME' THEN 1 ELSE 0 END::INTEGER AS Seg_PYME
    FROM clientes
),
unfilled AS (
    SELECT b.*,
           s.NPS_Promedio, s.NPS_Minimo, s.NPS_Maximo, s.NPS_Ultimo, s.NPS_Std, s.NPS_Come, s.NPS_Impl, s.NPS_Inci,
           s.CSAT_Promedio, s.CSAT_Minimo, s.CSAT_PctPos, s.CSAT_Come, s.CSAT_Impl, s.CSAT_Inci,
           i.N_Incidentes, i.N_Total, i.Tiempo_Prom, i.Tiempo_Max, i.Pct_Fuera_SLA, i.Ratio_Incidentes,
           r.Tasa_Respuesta
    FROM base b
    LEFT JOIN sat s ON b.N_Cliente = s.N_Cliente
    LEFT JOIN inter i ON b.N_Cliente = i.N_Cliente
    LEFT JOIN rate r ON b.N_Cliente = r.N_Cliente
),
medians AS (
    SELECT median(Antiguedad_Anios) AS Antiguedad_Anios,
           median(NPS_Promedio) AS NPS_Promedio, median(NPS_Minimo) AS NPS_Minimo,
           median(NPS_Maximo) AS NPS_Maximo, median(NPS_Ultimo) AS NPS_Ultimo, median(NPS_Std) AS NPS_Std,
           median(NPS_Come) AS NPS_Come, median(NPS_Impl) AS NPS_Impl, median(NPS_Inci) AS NPS_Inci,
           median(CSAT_Promedio) AS CSAT_Promedio, median(CSAT_Minimo) AS CSAT_Minimo,
           median(CSAT_PctPos) AS CSAT_PctPos, median(CSAT_Come) AS CSAT_Come,
           median(CSAT_Impl) AS CSAT_Impl, median(CSAT_Inci) AS CSAT_Inci,
           median(N_Incidentes) AS N_Incidentes, median(N_Total) AS N_Total,
           median(Tiempo_Prom) AS Tiempo_Prom, median(Tiempo_Max) AS Tiempo_Max,
           median(Pct_Fuera_SLA) AS Pct_Fuera_SLA, median(Ratio_Incidentes) AS Ratio_Incidentes,
           median(Tasa_Respuesta) AS Tasa_Respuesta
    FROM unfilled
),
features AS (
    SELECT u.row_seq, u.N_Cliente, u.Estado_Cliente, u.Razon_Social, u.Segmento, u.Industria,
           COALESCE(u.Antiguedad_Anios, m.Antiguedad_Anios) AS Antiguedad_Anios, u.Churn, u.Seg_PYME,
           COALESCE(u.NPS_Promedio, m.NPS_Promedio) AS NPS_Promedio,
           COALESCE(u.NPS_Minimo, m.NPS_Minimo) AS NPS_Minimo,
           COALESCE(u.NPS_Maximo, m.NPS_Maximo) AS NPS_Maximo,
           COALESCE(u.NPS_Ultimo, m.NPS_Ultimo) AS NPS_Ultimo,
           COALESCE(u.NPS_Std, m.NPS_Std) AS NPS_Std,
           COALESCE(u.NPS_Come, m.NPS_Come) AS NPS_Come,
           COALESCE(u.NPS_Impl, m.NPS_Impl) AS NPS_Impl,
           COALESCE(u.NPS_Inci, m.NPS_Inci) AS NPS_Inci,
           COALESCE(u.CSAT_Promedio, m.CSAT_Promedio) AS CSAT_Promedio,
           COALESCE(u.CSAT_Minimo, m.CSAT_Minimo) AS CSAT_Minimo,
           COALESCE(u.CSAT_PctPos, m.CSAT_PctPos) AS CSAT_PctPos,
           COALESCE(u.CSAT_Come, m.CSAT_Come) AS CSAT_Come,
           COALESCE(u.CSAT_Impl, m.CSAT_Impl) AS CSAT_Impl,
           COALESCE(u.CSAT_Inci, m.CSAT_Inci) AS CSAT_Inci,
           COALESCE(u.N_Incidentes, m.N_Incidentes) AS N_Incidentes,
           COALESCE(u.N_Total, m.N_Total) AS N_Total,
           COALESCE(u.Tiempo_Prom, m.Tiempo_Prom) AS Tiempo_Prom,
           COALESCE(u.Tiempo_Max, m.Tiempo_Max) AS Tiempo_Max,
           COALESCE(u.Pct_Fuera_SLA, m.Pct_Fuera_SLA) AS Pct_Fuera_SLA,
           COALESCE(u.Ratio_Incidentes, m.Ratio_Incidentes) AS Ratio_Incidentes,
           COALESCE(u.Tasa_Respuesta, m.Tasa_Respuesta) AS Tasa_Respuesta
    FROM unfilled u CROSS JOIN medians m
)
