SELECT row_seq, N_Cliente, NULLIF(Estado_Cliente, '') AS Estado_Cliente,
       NULLIF(Razon_Social, '') AS Razon_Social, NULLIF(Segmento, '') AS Segmento,
       NULLIF(Industria, '') AS Industria,
       CASE WHEN regexp_full_match(trim(NULLIF(Antiguedad_Anios, '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(Antiguedad_Anios) AS DOUBLE))
            THEN TRY_CAST(trim(Antiguedad_Anios) AS DOUBLE) END AS Antiguedad_Anios,
       CASE WHEN Estado_Cliente = 'Inactivo' THEN 1 ELSE 0 END::INTEGER AS Churn,
       CASE WHEN Segmento = 'PYME' THEN 1 ELSE 0 END::INTEGER AS Seg_PYME
FROM clientes
