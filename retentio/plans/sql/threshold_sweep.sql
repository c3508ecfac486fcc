WITH
-- include: evaluation
SELECT j, t, tp, fp, fn, prec, rec, 2 * prec * rec / greatest(prec + rec, 1e-8) AS f1 FROM sweep_scores
