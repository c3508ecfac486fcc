WITH
-- include: responses
,
scaled AS (
    SELECT Tipo_Metrica AS metric, Score, Respuesta_text,
           CASE WHEN Tipo_Metrica = 'NPS' THEN 0 ELSE 1 END::DOUBLE AS lo,
           CASE WHEN Tipo_Metrica = 'NPS' THEN 10 ELSE 5 END::DOUBLE AS hi
    FROM responses WHERE Tipo_Metrica IN ('NPS', 'CSAT')
)
SELECT metric, count(*) AS n_rows,
       count(*) FILTER (WHERE Respuesta_text IS NULL) AS n_missing,
       count(*) FILTER (WHERE Respuesta_text IS NOT NULL AND Score IS NULL) AS n_unusable,
       count(*) FILTER (WHERE Score < lo) AS n_below,
       count(*) FILTER (WHERE Score > hi) AS n_above,
       count(*) FILTER (WHERE Score >= lo AND Score <= hi AND Score <> floor(Score)) AS n_fractional
FROM scaled GROUP BY metric
