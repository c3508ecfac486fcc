WITH
-- include: surveys
SELECT N_Cliente,
       round_even((count(*) FILTER (WHERE Estado = 'Respondida'))::DOUBLE / count(*)::DOUBLE * 100::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE AS Tasa_Respuesta
FROM survey_rows
WHERE N_Cliente IS NOT NULL AND stage IN ('Comercializacion', 'Implementacion', 'Incidente')
GROUP BY N_Cliente
