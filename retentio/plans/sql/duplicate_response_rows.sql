SELECT min(row_seq) AS first_row_seq, N_Cliente, ID_Encuesta, ID_Pregunta, Respuesta, Marca_Temporal,
       count(*) AS n_rows
FROM respuestas
GROUP BY N_Cliente, ID_Encuesta, ID_Pregunta, Respuesta, Marca_Temporal
HAVING count(*) >= 2
