WITH
-- include: model
SELECT row_seq, N_Cliente, Churn, x[2:] AS features FROM design
