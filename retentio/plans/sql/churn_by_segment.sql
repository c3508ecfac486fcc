WITH
-- include: model
SELECT Segmento, avg(Churn) * 100::DOUBLE AS churn_pct, count(*) AS n_customers
FROM scored WHERE Segmento IS NOT NULL GROUP BY Segmento
