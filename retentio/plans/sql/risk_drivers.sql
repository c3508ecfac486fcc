WITH
-- include: model
,
names AS (SELECT unnest(['NPS_Promedio', 'NPS_Minimo', 'NPS_Maximo', 'NPS_Ultimo', 'NPS_Std', 'CSAT_Promedio', 'CSAT_Minimo', 'CSAT_PctPos', 'NPS_Come', 'NPS_Impl', 'NPS_Inci', 'CSAT_Come', 'CSAT_Impl', 'CSAT_Inci', 'N_Incidentes', 'Ratio_Incidentes', 'Tiempo_Prom', 'Tiempo_Max', 'Pct_Fuera_SLA', 'Tasa_Respuesta', 'Antiguedad_Anios', 'Seg_PYME']) AS feature, unnest(range(1, 23)) AS position),
contributions AS (
    SELECT d.row_seq, n.feature,
           (0.25::DOUBLE * t.w1[n.position + 1] + 0.35::DOUBLE * t.w2[n.position + 1]
            + 0.40::DOUBLE * t.w3[n.position + 1]) * d.x[n.position + 1] AS c
    FROM design d CROSS JOIN names n CROSS JOIN training t
),
ranked AS (
    SELECT row_seq, feature, c, row_number() OVER (PARTITION BY row_seq ORDER BY c DESC, feature DESC) AS k
    FROM contributions
),
top AS (
    SELECT row_seq,
           any_value(CASE WHEN k = 1 AND c > 0 THEN feature END) AS driver_1,
           any_value(CASE WHEN k = 1 AND c > 0 THEN c END) AS contribution_1,
           any_value(CASE WHEN k = 2 AND c > 0 THEN feature END) AS driver_2,
           any_value(CASE WHEN k = 2 AND c > 0 THEN c END) AS contribution_2,
           any_value(CASE WHEN k = 3 AND c > 0 THEN feature END) AS driver_3,
           any_value(CASE WHEN k = 3 AND c > 0 THEN c END) AS contribution_3
    FROM ranked WHERE k <= 3 GROUP BY row_seq
)
SELECT s.row_seq, s.N_Cliente, s.Prob_Churn, s.Nivel_Riesgo, t.driver_1, t.contribution_1,
       t.driver_2, t.contribution_2, t.driver_3, t.contribution_3
FROM scored s JOIN top t ON s.row_seq = t.row_seq
