WITH
-- include: model
SELECT count(*) AS n_customers,
       count(*) FILTER (WHERE Nivel_Riesgo IN ('CRÍTICO', 'ALTO')) AS n_alerts,
       count(*) FILTER (WHERE Nivel_Riesgo = 'CRÍTICO') AS n_critical,
       count(*) FILTER (WHERE Nivel_Riesgo IN ('CRÍTICO', 'ALTO')) AS n_listed
FROM scored
