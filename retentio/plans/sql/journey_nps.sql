WITH
-- include: model
,
means AS (SELECT avg(NPS_Come) AS v0, avg(NPS_Impl) AS v1, avg(NPS_Inci) AS v2 FROM scored)
SELECT 'Comercialización' AS stage, v0 AS value FROM means
UNION ALL SELECT 'Implementación', v1 FROM means
UNION ALL SELECT 'Incidente', v2 FROM means
