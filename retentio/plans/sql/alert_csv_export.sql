WITH
-- include: model
SELECT * EXCLUDE (p) FROM scored WHERE Nivel_Riesgo IN ('CRÍTICO', 'ALTO')
