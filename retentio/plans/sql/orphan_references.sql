WITH
cust AS (SELECT DISTINCT N_Cliente AS k FROM clientes WHERE N_Cliente IS NOT NULL),
surv AS (SELECT DISTINCT ID_Encuesta AS k FROM encuestas WHERE ID_Encuesta IS NOT NULL),
ques AS (SELECT DISTINCT ID_Pregunta AS k FROM preguntas WHERE ID_Pregunta IS NOT NULL),
refs AS (
    SELECT 'interacciones.N_Cliente' AS reference, i.N_Cliente AS v, c.k IS NOT NULL AS known
    FROM interacciones i LEFT JOIN cust c ON i.N_Cliente = c.k
    UNION ALL
    SELECT 'encuestas.N_Cliente', e.N_Cliente, c.k IS NOT NULL FROM encuestas e LEFT JOIN cust c ON e.N_Cliente = c.k
    UNION ALL
    SELECT 'respuestas.N_Cliente', r.N_Cliente, c.k IS NOT NULL FROM respuestas r LEFT JOIN cust c ON r.N_Cliente = c.k
    UNION ALL
    SELECT 'respuestas.ID_Encuesta', r.ID_Encuesta, s.k IS NOT NULL FROM respuestas r LEFT JOIN surv s ON r.ID_Encuesta = s.k
    UNION ALL
    SELECT 'respuestas.ID_Pregunta', r.ID_Pregunta, q.k IS NOT NULL FROM respuestas r LEFT JOIN ques q ON r.ID_Pregunta = q.k
)
SELECT reference, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT known) AS n_orphan,
       count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT known) AS n_orphan_keys
FROM refs GROUP BY reference
