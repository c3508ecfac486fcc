WITH counts AS (
    SELECT 'Clientes' AS table_name, 'clientes' AS found_as, (SELECT count(*) FROM clientes) AS n_rows
    UNION ALL SELECT 'Interacciones', 'interacciones', (SELECT count(*) FROM interacciones)
    UNION ALL SELECT 'Encuestas', 'encuestas', (SELECT count(*) FROM encuestas)
    UNION ALL SELECT 'Preguntas', 'preguntas', (SELECT count(*) FROM preguntas)
    UNION ALL SELECT 'Respuestas', 'respuestas', (SELECT count(*) FROM respuestas)
)
SELECT table_name, found_as, n_rows, CASE WHEN n_rows > 0 THEN 'ok' ELSE 'empty' END AS status,
       bool_and(n_rows > 0) OVER () AS run_ok
FROM counts
