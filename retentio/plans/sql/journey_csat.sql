WITH
-- include: model
,
means AS (SELECT avg(CSAT_Come) * 20::DOUBLE AS v0, avg(CSAT_Impl) * 20::DOUBLE AS v1, avg(CSAT_Inci) * 20::DOUBLE AS v2 FROM scored)
SELECT 'Comercialización' AS stage, v0 AS value FROM means
UNION ALL SELECT 'Implementación', v1 FROM means
UNION ALL SELECT 'Incidente', v2 FROM means
