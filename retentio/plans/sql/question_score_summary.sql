WITH
-- include: responses
SELECT ID_Pregunta, max(Tipo_Metrica) AS Tipo_Metrica, count(*) AS n_rows, count(Score) AS n_scores,
       avg(Score) AS mean_score, min(Score) AS min_score, max(Score) AS max_score
FROM responses WHERE ID_Pregunta IS NOT NULL
GROUP BY ID_Pregunta
