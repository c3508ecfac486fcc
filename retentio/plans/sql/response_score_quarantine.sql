WITH parsed AS (
    SELECT row_seq, N_Cliente, ID_Encuesta, ID_Pregunta, Respuesta,
           regexp_full_match(trim(Respuesta), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(Respuesta) AS DOUBLE)) AS usable
    FROM respuestas
    WHERE Respuesta IS NOT NULL AND Respuesta <> ''
)
SELECT row_seq, N_Cliente, ID_Encuesta, ID_Pregunta, Respuesta,
       CASE WHEN lower(trim(Respuesta)) IN ('nan', 'inf', '+inf', '-inf', 'infinity') THEN 'non_finite'
            ELSE 'not_a_number' END AS reason
FROM parsed WHERE NOT COALESCE(usable, false)
