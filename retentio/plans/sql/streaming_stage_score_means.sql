WITH
-- include: responses
SELECT Etapa, Tipo_Metrica AS metric, count(*) AS n_rows, count(Score) AS n_scores, avg(Score) AS mean_score
FROM responses
WHERE pre_churn AND Tipo_Metrica IN ('NPS', 'CSAT')
GROUP BY 1, 2
