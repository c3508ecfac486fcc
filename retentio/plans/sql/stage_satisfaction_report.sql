WITH
-- include: responses
,
per_stage AS (
SELECT Etapa,
       count(Score) FILTER (WHERE Tipo_Metrica = 'NPS') AS n_nps,
       avg(Score) FILTER (WHERE Tipo_Metrica = 'NPS') AS nps_mean,
       count(Score) FILTER (WHERE Tipo_Metrica = 'CSAT') AS n_csat,
       avg(Score) FILTER (WHERE Tipo_Metrica = 'CSAT') AS csat_mean,
       round_even(avg(Pos) FILTER (WHERE Tipo_Metrica = 'CSAT') * 100::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE AS csat_pct_pos
FROM responses WHERE pre_churn
GROUP BY Etapa
)
SELECT f.Etapa, COALESCE(p.n_nps, 0) AS n_nps, p.nps_mean, COALESCE(p.n_csat, 0) AS n_csat, p.csat_mean,
       p.csat_pct_pos
FROM (VALUES ('Comercializacion'), ('Implementacion'), ('Incidente')) f(Etapa)
LEFT JOIN per_stage p ON f.Etapa = p.Etapa
