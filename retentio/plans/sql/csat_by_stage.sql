WITH
-- include: responses
SELECT N_Cliente, Etapa, count(Score) AS n_answers, avg(Score) AS mean_score,
       round_even(avg(Pos) * 100::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE AS pct_pos
FROM responses
WHERE Tipo_Metrica = 'CSAT' AND pre_churn AND N_Cliente IS NOT NULL
GROUP BY N_Cliente, Etapa
