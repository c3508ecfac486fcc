WITH
-- include: interactions
,
per_stage AS (
    SELECT stage, count(*) AS n_rows, count(hours) AS n_hours, avg(hours) AS mean_hours, max(hours) AS max_hours,
           round_even((count(*) FILTER (WHERE hours > 48))::DOUBLE / count(*)::DOUBLE * 100::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE AS pct_over_sla
    FROM inter_pre
    GROUP BY stage
)
SELECT f.stage, COALESCE(p.n_rows, 0) AS n_rows, COALESCE(p.n_hours, 0) AS n_hours, p.mean_hours, p.max_hours,
       p.pct_over_sla
FROM (VALUES ('Comercializacion'), ('Implementacion'), ('Incidente')) f(stage)
LEFT JOIN per_stage p ON f.stage = p.stage
