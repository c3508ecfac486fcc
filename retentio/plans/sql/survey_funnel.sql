WITH
-- include: surveys
,
staged AS (
    SELECT * FROM survey_rows
    WHERE stage IN ('Comercializacion', 'Implementacion', 'Incidente', 'Baja de servicio')
),
referenced AS (
    SELECT DISTINCT ID_Encuesta FROM respuestas WHERE ID_Encuesta IS NOT NULL
)
,
per_stage AS (
SELECT s.stage, count(*) AS n_rows, count(DISTINCT s.ID_Encuesta) AS n_surveys,
       count(*) FILTER (WHERE s.Estado = 'Respondida') AS n_answered,
       round_even((count(*) FILTER (WHERE s.Estado = 'Respondida'))::DOUBLE / count(*)::DOUBLE * 100::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE AS response_rate,
       count(DISTINCT r.ID_Encuesta) AS n_with_answers
FROM staged s LEFT JOIN referenced r ON s.ID_Encuesta = r.ID_Encuesta
GROUP BY s.stage
)
SELECT f.stage, COALESCE(p.n_rows, 0) AS n_rows, COALESCE(p.n_surveys, 0) AS n_surveys,
       COALESCE(p.n_answered, 0) AS n_answered, p.response_rate, COALESCE(p.n_with_answers, 0) AS n_with_answers
FROM (VALUES ('Comercializacion'), ('Implementacion'), ('Incidente'), ('Baja de servicio')) f(stage)
LEFT JOIN per_stage p ON f.stage = p.stage
