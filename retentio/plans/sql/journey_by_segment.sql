WITH
-- include: features
,
per AS (
    SELECT Segmento, count(*) AS n_customers,
           avg(NPS_Come) AS n0, avg(CSAT_Come) * 20::DOUBLE AS c0,
           avg(NPS_Impl) AS n1, avg(CSAT_Impl) * 20::DOUBLE AS c1,
           avg(NPS_Inci) AS n2, avg(CSAT_Inci) * 20::DOUBLE AS c2
    FROM features WHERE Segmento IS NOT NULL GROUP BY Segmento
)
SELECT Segmento, 'Comercialización' AS stage, n_customers, n0 AS nps_value, c0 AS csat_value FROM per
UNION ALL
SELECT Segmento, 'Implementación', n_customers, n1, c1 FROM per
UNION ALL
SELECT Segmento, 'Incidente', n_customers, n2, c2 FROM per
