WITH
-- include: model
SELECT p50, p75, p90, n_rows FROM cutoffs
