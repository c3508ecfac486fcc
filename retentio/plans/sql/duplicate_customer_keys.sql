WITH versions AS (
    SELECT N_Cliente, count(*) AS n, min(row_seq) AS first_seq, max(row_seq) AS last_seq
    FROM clientes WHERE N_Cliente IS NOT NULL
    GROUP BY N_Cliente, Razon_Social, Segmento, Industria, Antiguedad_Anios, Estado_Cliente
),
per_key AS (
    SELECT N_Cliente, sum(n) AS n_rows, count(*) AS n_versions, min(first_seq) AS first_row_seq,
           max(last_seq) AS last_row_seq
    FROM versions GROUP BY N_Cliente
)
SELECT k.N_Cliente, k.n_rows::BIGINT AS n_rows, k.n_versions, k.n_versions > 1 AS conflicting,
       k.first_row_seq, k.last_row_seq, c.Estado_Cliente AS last_status
FROM per_key k JOIN clientes c ON c.row_seq = k.last_row_seq
WHERE k.n_rows >= 2
