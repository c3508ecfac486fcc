WITH
-- include: evaluation
SELECT row_seq, N_Cliente, Churn, p FROM sample
