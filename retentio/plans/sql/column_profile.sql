WITH cells AS (
    SELECT 'clientes' AS table_name, unnest([
        {'c': 'row_seq', 'v': CAST(row_seq AS VARCHAR)},
        {'c': 'N_Cliente', 'v': CAST(N_Cliente AS VARCHAR)},
        {'c': 'Razon_Social', 'v': Razon_Social},
        {'c': 'Segmento', 'v': Segmento},
        {'c': 'Industria', 'v': Industria},
        {'c': 'Antiguedad_Anios', 'v': Antiguedad_Anios},
        {'c': 'Estado_Cliente', 'v': Estado_Cliente}]) AS cell
    FROM clientes
    UNION ALL
    SELECT 'interacciones', unnest([
        {'c': 'row_seq', 'v': CAST(row_seq AS VARCHAR)},
        {'c': 'N_Cliente', 'v': CAST(N_Cliente AS VARCHAR)},
        {'c': 'Tipo_Interaccion', 'v': Tipo_Interaccion},
        {'c': 'Tiempo_Resolucion_Horas', 'v': Tiempo_Resolucion_Horas},
        {'c': 'Marca_Temporal', 'v': CAST(Marca_Temporal AS VARCHAR)}])
    FROM interacciones
    UNION ALL
    SELECT 'encuestas', unnest([
        {'c': 'row_seq', 'v': CAST(row_seq AS VARCHAR)},
        {'c': 'ID_Encuesta', 'v': CAST(ID_Encuesta AS VARCHAR)},
        {'c': 'N_Cliente', 'v': CAST(N_Cliente AS VARCHAR)},
        {'c': 'Etapa', 'v': Etapa},
        {'c': 'Estado', 'v': Estado},
        {'c': 'Marca_Temporal', 'v': CAST(Marca_Temporal AS VARCHAR)}])
    FROM encuestas
    UNION ALL
    SELECT 'preguntas', unnest([
        {'c': 'row_seq', 'v': CAST(row_seq AS VARCHAR)},
        {'c': 'ID_Pregunta', 'v': CAST(ID_Pregunta AS VARCHAR)},
        {'c': 'Tipo_Metrica', 'v': Tipo_Metrica},
        {'c': 'Texto_Pregunta', 'v': Texto_Pregunta}])
    FROM preguntas
    UNION ALL
    SELECT 'respuestas', unnest([
        {'c': 'row_seq', 'v': CAST(row_seq AS VARCHAR)},
        {'c': 'N_Cliente', 'v': CAST(N_Cliente AS VARCHAR)},
        {'c': 'ID_Encuesta', 'v': CAST(ID_Encuesta AS VARCHAR)},
        {'c': 'ID_Pregunta', 'v': CAST(ID_Pregunta AS VARCHAR)},
        {'c': 'Respuesta', 'v': Respuesta},
        {'c': 'Marca_Temporal', 'v': CAST(Marca_Temporal AS VARCHAR)}])
    FROM respuestas
)
SELECT table_name, cell.c AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE cell.v IS NULL) AS n_null,
       count(*) FILTER (WHERE cell.v = '') AS n_blank,
       count(DISTINCT cell.v) AS n_distinct
FROM cells
GROUP BY table_name, cell.c
