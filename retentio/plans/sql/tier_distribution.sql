WITH
-- include: model
,
per_tier AS (SELECT Nivel_Riesgo, count(*) AS n FROM scored GROUP BY Nivel_Riesgo)
SELECT Nivel_Riesgo, n, n::DOUBLE / sum(n) OVER () AS share,
       row_number() OVER (ORDER BY n DESC, Nivel_Riesgo ASC)::INTEGER AS rank
FROM per_tier
