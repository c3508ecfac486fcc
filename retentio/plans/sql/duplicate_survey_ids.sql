WITH versions AS (
    SELECT ID_Encuesta, count(*) AS n, min(row_seq) AS first_seq, max(row_seq) AS last_seq
    FROM encuestas WHERE ID_Encuesta IS NOT NULL
    GROUP BY ID_Encuesta, N_Cliente, Etapa, Estado, Marca_Temporal
),
per_key AS (
    SELECT ID_Encuesta, sum(n) AS n_rows, count(*) AS n_versions, min(first_seq) AS first_row_seq,
           max(last_seq) AS last_row_seq
    FROM versions GROUP BY ID_Encuesta
)
SELECT k.ID_Encuesta, k.n_rows::BIGINT AS n_rows, k.n_versions, k.first_row_seq, k.last_row_seq,
       e.Etapa AS last_etapa, e.Estado AS last_estado
FROM per_key k JOIN encuestas e ON e.row_seq = k.last_row_seq
WHERE k.n_rows >= 2
