WITH last AS (
    SELECT ID_Pregunta, arg_max_null(NULLIF(Tipo_Metrica, ''), row_seq) AS Tipo_Metrica, count(*) AS n_rows
    FROM preguntas WHERE ID_Pregunta IS NOT NULL GROUP BY ID_Pregunta
)
SELECT ID_Pregunta, Tipo_Metrica, n_rows,
       CASE WHEN Tipo_Metrica IN ('NPS', 'CSAT') THEN Tipo_Metrica END AS counts_as
FROM last
