WITH
-- include: responses
, scores AS (
    SELECT date_trunc('month', timezone('UTC', Marca_Temporal)) AS start, Tipo_Metrica, Etapa, Score
    FROM responses
    WHERE Score IS NOT NULL AND Tipo_Metrica IN ('NPS', 'CSAT') AND Marca_Temporal IS NOT NULL
),
monthly AS (
    SELECT start,
           100.0 * (count(*) FILTER (WHERE Tipo_Metrica = 'NPS' AND Score >= 9)
                    - count(*) FILTER (WHERE Tipo_Metrica = 'NPS' AND Score <= 6))
               / NULLIF(count(*) FILTER (WHERE Tipo_Metrica = 'NPS'), 0) AS nps,
           100.0 * count(*) FILTER (WHERE Tipo_Metrica = 'CSAT' AND Etapa = 'Comercializacion' AND Score >= 4)
               / NULLIF(count(*) FILTER (WHERE Tipo_Metrica = 'CSAT' AND Etapa = 'Comercializacion'), 0) AS csat_come,
           100.0 * count(*) FILTER (WHERE Tipo_Metrica = 'CSAT' AND Etapa = 'Incidente' AND Score >= 4)
               / NULLIF(count(*) FILTER (WHERE Tipo_Metrica = 'CSAT' AND Etapa = 'Incidente'), 0) AS csat_inci
    FROM scores GROUP BY start
)
SELECT strftime(m.start, '%Y-%m') AS month, m.nps, m.nps - p.nps AS nps_change,
       m.csat_come, m.csat_come - p.csat_come AS csat_come_change,
       m.csat_inci, m.csat_inci - p.csat_inci AS csat_inci_change
FROM monthly m LEFT JOIN monthly p ON p.start = m.start - INTERVAL 1 MONTH
