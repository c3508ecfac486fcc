WITH
-- include: model
,
per_tier AS (SELECT Nivel_Riesgo, count(*) AS n, avg(Churn) * 100::DOUBLE AS pct FROM scored GROUP BY Nivel_Riesgo)
SELECT f.Nivel_Riesgo, f.band, COALESCE(g.n, 0) AS n_customers, COALESCE(g.pct, 0::DOUBLE) AS churn_pct, f.Accion_Corta
FROM (VALUES (0, 'CRÍTICO', 'P90 - P100', 'Contacto inmediato'), (1, 'ALTO', 'P75 - P90', 'Llamado ejecutivo'),
             (2, 'MEDIO', 'P50 - P75', 'Seguimiento'), (3, 'BAJO', 'P0 - P50', 'Monitoreo normal'))
     f(ord, Nivel_Riesgo, band, Accion_Corta)
LEFT JOIN per_tier g ON f.Nivel_Riesgo = g.Nivel_Riesgo
