WITH
-- include: model
,
binned AS (SELECT least(floor(Prob_Churn / 2.5) + 1, 40)::INTEGER AS bin, Nivel_Riesgo FROM scored WHERE Prob_Churn IS NOT NULL)
SELECT bin, (bin - 1) * 2.5::DOUBLE AS bin_low, bin * 2.5::DOUBLE AS bin_high, Nivel_Riesgo, count(*) AS n
FROM binned GROUP BY bin, Nivel_Riesgo
