WITH
-- include: model
,
ranked AS (
    SELECT *, row_number() OVER (ORDER BY Prob_Churn DESC, N_Cliente ASC NULLS LAST, row_seq ASC)::INTEGER AS rank
    FROM scored WHERE Nivel_Riesgo IN ('CRÍTICO', 'ALTO')
)
SELECT Razon_Social AS "Empresa", Segmento AS "Segmento", Prob_Churn AS "Prob. Churn",
       NPS_Minimo AS "NPS Mín.", CSAT_Minimo AS "CSAT Mín.", Nivel_Riesgo AS "Riesgo",
       Accion_Corta AS "Acción", rank
FROM ranked WHERE rank <= 8
