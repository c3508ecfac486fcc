WITH
-- include: evaluation
SELECT j, t, fpr, tpr, row_number() OVER (ORDER BY fpr, tpr, j)::INTEGER AS ord FROM roc
