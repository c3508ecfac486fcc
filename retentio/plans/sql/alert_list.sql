WITH
-- include: model
SELECT * EXCLUDE (p),
       row_number() OVER (ORDER BY Prob_Churn DESC, N_Cliente ASC NULLS LAST, row_seq ASC)::INTEGER AS rank
FROM scored WHERE Nivel_Riesgo IN ('CRÍTICO', 'ALTO')
