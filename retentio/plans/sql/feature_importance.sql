WITH
-- include: model
,
names AS (SELECT unnest(['NPS_Promedio', 'NPS_Minimo', 'NPS_Maximo', 'NPS_Ultimo', 'NPS_Std', 'CSAT_Promedio', 'CSAT_Minimo', 'CSAT_PctPos', 'NPS_Come', 'NPS_Impl', 'NPS_Inci', 'CSAT_Come', 'CSAT_Impl', 'CSAT_Inci', 'N_Incidentes', 'Ratio_Incidentes', 'Tiempo_Prom', 'Tiempo_Max', 'Pct_Fuera_SLA', 'Tasa_Respuesta', 'Antiguedad_Anios', 'Seg_PYME']) AS feature, unnest(range(1, 23)) AS position),
weights AS (
    SELECT n.feature, n.position::INTEGER AS position,
           0.25::DOUBLE * t.w1[n.position + 1] + 0.35::DOUBLE * t.w2[n.position + 1] + 0.40::DOUBLE * t.w3[n.position + 1] AS blended_weight,
           t.w1[n.position + 1] AS weight_m1, t.w2[n.position + 1] AS weight_m2, t.w3[n.position + 1] AS weight_m3
    FROM names n CROSS JOIN training t
)
SELECT *, row_number() OVER (ORDER BY abs(blended_weight) DESC, position ASC)::INTEGER AS rank FROM weights
