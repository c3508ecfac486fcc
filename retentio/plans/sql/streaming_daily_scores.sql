WITH
-- include: responses
SELECT CAST(timezone('UTC', Marca_Temporal) AS DATE) AS day, Tipo_Metrica AS metric,
       count(*) AS n_rows, count(Score) AS n_scores, avg(Score) AS mean_score
FROM responses
WHERE pre_churn AND Tipo_Metrica IN ('NPS', 'CSAT') AND Marca_Temporal IS NOT NULL
GROUP BY 1, 2
