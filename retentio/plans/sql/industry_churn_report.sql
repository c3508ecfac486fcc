WITH
-- include: model
SELECT Industria, count(*) AS n, avg(Churn) * 100::DOUBLE AS churn_pct, avg(Prob_Churn) AS mean_prob,
       count(*) FILTER (WHERE Nivel_Riesgo IN ('CRÍTICO', 'ALTO')) AS n_alerts
FROM scored GROUP BY Industria
