WITH
-- include: responses
SELECT N_Cliente,
       avg(Score) AS CSAT_Promedio, min(Score) AS CSAT_Minimo,
       round_even(avg(Pos) * 100::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE AS CSAT_PctPos,
       avg(Score) FILTER (WHERE Etapa = 'Comercializacion') AS CSAT_Come,
       avg(Score) FILTER (WHERE Etapa = 'Implementacion') AS CSAT_Impl,
       avg(Score) FILTER (WHERE Etapa = 'Incidente') AS CSAT_Inci
FROM responses
WHERE Tipo_Metrica = 'CSAT' AND pre_churn AND N_Cliente IS NOT NULL
GROUP BY N_Cliente
