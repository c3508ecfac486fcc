WITH
-- include: responses
SELECT N_Cliente, Etapa, count(Score) AS n_answers, avg(Score) AS mean_score
FROM responses
WHERE Tipo_Metrica = 'NPS' AND pre_churn AND N_Cliente IS NOT NULL
GROUP BY N_Cliente, Etapa
