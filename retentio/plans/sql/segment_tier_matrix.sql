WITH
-- include: model
SELECT Segmento, Nivel_Riesgo, count(*) AS n, avg(Churn) * 100::DOUBLE AS churn_pct, avg(Prob_Churn) AS mean_prob
FROM scored GROUP BY Segmento, Nivel_Riesgo
