WITH
-- include: responses
, contacts AS (
    SELECT row_number() OVER () AS id, N_Cliente, Marca_Temporal AS happened,
           CASE Tipo_Interaccion
               WHEN 'Comercialización' THEN 'Comercializacion' WHEN 'comercializacion' THEN 'Comercializacion'
               WHEN 'Implementación' THEN 'Implementacion' WHEN 'implementacion' THEN 'Implementacion'
               WHEN 'incidente' THEN 'Incidente' ELSE Tipo_Interaccion END AS stage
    FROM interacciones WHERE N_Cliente IS NOT NULL AND Marca_Temporal IS NOT NULL
),
answers AS (
    SELECT N_Cliente, Marca_Temporal AS answered, row_seq, Score
    FROM responses
    WHERE Tipo_Metrica = 'NPS' AND pre_churn AND Score IS NOT NULL AND N_Cliente IS NOT NULL AND Marca_Temporal IS NOT NULL
),
compared AS (
    SELECT c.id, c.stage,
           arg_max(a.Score, (a.answered, a.row_seq)) FILTER (WHERE a.answered < c.happened) AS before,
           arg_min(a.Score, (a.answered, a.row_seq)) FILTER (WHERE a.answered >= c.happened) AS after
    FROM contacts c LEFT JOIN answers a ON a.N_Cliente = c.N_Cliente
    GROUP BY c.id, c.stage
),
stages AS (SELECT unnest(['Comercializacion', 'Implementacion', 'Incidente']) AS stage)
SELECT s.stage, count(c.id) AS n_interactions, count(c.before + c.after) AS n_compared,
       avg(c.before) FILTER (WHERE c.after IS NOT NULL) AS mean_before,
       avg(c.after) FILTER (WHERE c.before IS NOT NULL) AS mean_after,
       avg(c.after - c.before) AS mean_change
FROM stages s LEFT JOIN compared c ON c.stage = s.stage
GROUP BY s.stage
