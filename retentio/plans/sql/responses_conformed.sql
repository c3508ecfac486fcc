WITH
-- include: responses
SELECT row_seq, N_Cliente, ID_Encuesta, ID_Pregunta, Tipo_Metrica, Etapa, Score, Pos::INTEGER AS Pos, pre_churn
FROM responses
