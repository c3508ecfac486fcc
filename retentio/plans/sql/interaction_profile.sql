WITH
-- include: interactions
SELECT N_Cliente,
       (count(*) FILTER (WHERE stage = 'Incidente'))::DOUBLE AS N_Incidentes,
       count(*)::DOUBLE AS N_Total,
       avg(hours) AS Tiempo_Prom,
       max(hours) AS Tiempo_Max,
       round_even((count(*) FILTER (WHERE hours > 48))::DOUBLE / count(*)::DOUBLE * 100::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE AS Pct_Fuera_SLA,
       (count(*) FILTER (WHERE stage = 'Incidente'))::DOUBLE / (count(*)::DOUBLE + 1::DOUBLE) AS Ratio_Incidentes
FROM inter_pre WHERE N_Cliente IS NOT NULL
GROUP BY N_Cliente
