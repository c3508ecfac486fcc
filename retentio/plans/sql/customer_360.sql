WITH
-- include: model
,
i AS (SELECT N_Cliente, count(*) AS n, max(Marca_Temporal) AS last_at FROM interacciones WHERE N_Cliente IS NOT NULL GROUP BY N_Cliente),
e AS (SELECT N_Cliente, count(*) AS n FROM encuestas WHERE N_Cliente IS NOT NULL GROUP BY N_Cliente),
r AS (SELECT N_Cliente, count(*) AS n, max(Marca_Temporal) AS last_at FROM respuestas WHERE N_Cliente IS NOT NULL GROUP BY N_Cliente)
SELECT s.row_seq, s.N_Cliente, s.Razon_Social, s.Segmento, s.Churn, s.Prob_Churn, s.Nivel_Riesgo,
       COALESCE(i.n, 0) AS n_interactions, COALESCE(e.n, 0) AS n_surveys, COALESCE(r.n, 0) AS n_answers,
       i.last_at AS last_interaction_at, r.last_at AS last_answer_at
FROM scored s
LEFT JOIN i ON s.N_Cliente = i.N_Cliente
LEFT JOIN e ON s.N_Cliente = e.N_Cliente
LEFT JOIN r ON s.N_Cliente = r.N_Cliente
