WITH
-- include: model
SELECT avg(Churn) * 100::DOUBLE AS churn_rate, count(*) AS n_rows, count(*) FILTER (WHERE Churn = 1) AS n_churned
FROM scored
