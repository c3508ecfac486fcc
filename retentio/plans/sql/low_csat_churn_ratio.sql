WITH
-- include: responses
, positive AS (
    SELECT N_Cliente, round_even(avg(Pos) * 100::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE AS share
    FROM responses
    WHERE Tipo_Metrica = 'CSAT' AND pre_churn AND N_Cliente IS NOT NULL
    GROUP BY N_Cliente
    HAVING count(Pos) > 0
),
grouped AS (
    SELECT count(*) FILTER (WHERE share < 60) AS n_low, count(*) FILTER (WHERE share >= 60) AS n_other,
           avg(CASE WHEN Estado_Cliente = 'Inactivo' THEN 100 ELSE 0 END) FILTER (WHERE share < 60) AS churn_low,
           avg(CASE WHEN Estado_Cliente = 'Inactivo' THEN 100 ELSE 0 END) FILTER (WHERE share >= 60) AS churn_other
    FROM clientes JOIN positive USING (N_Cliente)
)
SELECT *, CASE WHEN churn_other > 0 THEN churn_low / churn_other END AS ratio FROM grouped
