WITH
-- include: model
SELECT avg(CASE WHEN CSAT_Minimo < 2.5 THEN 1::DOUBLE ELSE 0::DOUBLE END) * 100::DOUBLE AS pct, count(*) AS n_rows
FROM scored
