WITH
-- include: responses
SELECT strftime(timezone('UTC', Marca_Temporal), '%Y-%m') AS month, Tipo_Metrica AS metric,
       count(*) AS n_rows, count(Score) AS n_scores, avg(Score) AS mean_score,
       CASE WHEN Tipo_Metrica = 'CSAT'
            THEN round_even(avg(Pos) * 100::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE END AS pct_pos
FROM responses
WHERE pre_churn AND Tipo_Metrica IN ('NPS', 'CSAT') AND Marca_Temporal IS NOT NULL
GROUP BY 1, 2
