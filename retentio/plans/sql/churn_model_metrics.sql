WITH
-- include: evaluation
,
f1s AS (SELECT j, t, 2 * prec * rec / greatest(prec + rec, 1e-8) AS f1 FROM sweep_scores),
best AS (SELECT COALESCE((SELECT t FROM f1s WHERE f1 > 0 ORDER BY f1 DESC, j ASC LIMIT 1), 0.5::DOUBLE) AS best_t),
confusion AS (
    SELECT count(*) FILTER (WHERE s.p >= b.best_t AND s.Churn = 1) AS tp,
           count(*) FILTER (WHERE s.p >= b.best_t AND s.Churn <> 1) AS fp,
           count(*) FILTER (WHERE s.p < b.best_t AND s.Churn <> 1) AS tn,
           count(*) FILTER (WHERE s.p < b.best_t AND s.Churn = 1) AS fn,
           count(*) AS n, any_value(b.best_t) AS best_t
    FROM sample s CROSS JOIN best b
),
ordered AS (SELECT fpr, tpr, row_number() OVER (ORDER BY fpr, tpr, j) AS ord FROM roc),
area AS (
    SELECT COALESCE(sum((fpr - prev_fpr) * (tpr + prev_tpr) / 2), 0) AS auc
    FROM (SELECT fpr, tpr, lag(fpr) OVER (ORDER BY ord) AS prev_fpr, lag(tpr) OVER (ORDER BY ord) AS prev_tpr
          FROM ordered)
    WHERE prev_fpr IS NOT NULL
),
rates AS (
    SELECT c.*, c.tp / greatest(c.tp + c.fp, 1)::DOUBLE AS prec, c.tp / greatest(c.tp + c.fn, 1)::DOUBLE AS rec
    FROM confusion c
)
SELECT CASE WHEN r.tp + r.fn > 0 AND r.fp + r.tn > 0 THEN a.auc ELSE 0::DOUBLE END AS auc,
       (r.tp + r.tn) / r.n::DOUBLE AS acc, r.prec, r.rec,
       2 * r.prec * r.rec / greatest(r.prec + r.rec, 1e-8) AS f1,
       r.tp, r.fp, r.tn, r.fn, r.best_t
FROM rates r CROSS JOIN area a
