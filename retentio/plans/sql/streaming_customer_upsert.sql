SELECT N_Cliente, max(row_seq) AS last_row_seq,
       arg_max_null(NULLIF(Estado_Cliente, ''), row_seq) AS Estado_Cliente,
       arg_max_null(NULLIF(Razon_Social, ''), row_seq) AS Razon_Social,
       arg_max_null(NULLIF(Segmento, ''), row_seq) AS Segmento,
       arg_max_null(NULLIF(Industria, ''), row_seq) AS Industria,
       arg_max_null(NULLIF(Antiguedad_Anios, ''), row_seq) AS Antiguedad_Anios,
       count(*) AS n_rows
FROM clientes
WHERE N_Cliente IS NOT NULL
GROUP BY N_Cliente
