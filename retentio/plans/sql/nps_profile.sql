WITH
-- include: responses
SELECT N_Cliente,
       avg(Score) AS NPS_Promedio, min(Score) AS NPS_Minimo, max(Score) AS NPS_Maximo,
       arg_max(Score, row_seq) FILTER (WHERE Score IS NOT NULL) AS NPS_Ultimo,
       stddev_samp(Score) AS NPS_Std,
       avg(Score) FILTER (WHERE Etapa = 'Comercializacion') AS NPS_Come,
       avg(Score) FILTER (WHERE Etapa = 'Implementacion') AS NPS_Impl,
       avg(Score) FILTER (WHERE Etapa = 'Incidente') AS NPS_Inci
FROM responses
WHERE Tipo_Metrica = 'NPS' AND pre_churn AND N_Cliente IS NOT NULL
GROUP BY N_Cliente
