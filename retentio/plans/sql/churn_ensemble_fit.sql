WITH
-- include: model
,
terms AS (SELECT * FROM (VALUES (0, 'intercept'), (1, 'NPS_Promedio'), (2, 'NPS_Minimo'), (3, 'NPS_Maximo'), (4, 'NPS_Ultimo'), (5, 'NPS_Std'), (6, 'CSAT_Promedio'), (7, 'CSAT_Minimo'), (8, 'CSAT_PctPos'), (9, 'NPS_Come'), (10, 'NPS_Impl'), (11, 'NPS_Inci'), (12, 'CSAT_Come'), (13, 'CSAT_Impl'), (14, 'CSAT_Inci'), (15, 'N_Incidentes'), (16, 'Ratio_Incidentes'), (17, 'Tiempo_Prom'), (18, 'Tiempo_Max'), (19, 'Pct_Fuera_SLA'), (20, 'Tasa_Respuesta'), (21, 'Antiguedad_Anios'), (22, 'Seg_PYME')) t(position, term)),
members AS (
    SELECT 1 AS member, w1 AS w, 0.25::DOUBLE AS blend FROM training
    UNION ALL SELECT 2, w2, 0.35::DOUBLE FROM training
    UNION ALL SELECT 3, w3, 0.40::DOUBLE FROM training
)
SELECT m.member::INTEGER AS member, t.term, t.position::INTEGER AS position,
       m.w[t.position + 1] AS weight, m.blend
FROM members m CROSS JOIN terms t
