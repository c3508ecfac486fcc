WITH
-- include: evaluation
,
metrics AS (
    -- churn_model_metrics, restated: AUC over the ROC points and recall at the best-F1 threshold.
    SELECT * FROM (
        WITH f1s AS (SELECT j, t, 2 * prec * rec / greatest(prec + rec, 1e-8) AS f1 FROM sweep_scores),
        best AS (SELECT COALESCE((SELECT t FROM f1s WHERE f1 > 0 ORDER BY f1 DESC, j ASC LIMIT 1), 0.5::DOUBLE) AS best_t),
        confusion AS (
            SELECT count(*) FILTER (WHERE s.p >= b.best_t AND s.Churn = 1) AS tp,
                   count(*) FILTER (WHERE s.p >= b.best_t AND s.Churn <> 1) AS fp,
                   count(*) FILTER (WHERE s.p < b.best_t AND s.Churn <> 1) AS tn,
                   count(*) FILTER (WHERE s.p < b.best_t AND s.Churn = 1) AS fn
            FROM sample s CROSS JOIN best b
        ),
        ordered AS (SELECT fpr, tpr, row_number() OVER (ORDER BY fpr, tpr, j) AS ord FROM roc),
        area AS (
            SELECT COALESCE(sum((fpr - prev_fpr) * (tpr + prev_tpr) / 2), 0) AS auc
            FROM (SELECT fpr, tpr, lag(fpr) OVER (ORDER BY ord) AS prev_fpr, lag(tpr) OVER (ORDER BY ord) AS prev_tpr
                  FROM ordered)
            WHERE prev_fpr IS NOT NULL
        )
        SELECT CASE WHEN c.tp + c.fn > 0 AND c.fp + c.tn > 0 THEN a.auc ELSE 0::DOUBLE END AS auc,
               c.tp / greatest(c.tp + c.fn, 1)::DOUBLE AS rec
        FROM confusion c CROSS JOIN area a
    )
)
SELECT strftime(timezone('UTC', now()), '%d/%m/%Y') AS run_date,
       count(*) FILTER (WHERE s.Nivel_Riesgo = 'CRÍTICO') AS n_critico,
       count(*) FILTER (WHERE s.Nivel_Riesgo = 'ALTO') AS n_alto,
       avg(s.Churn) * 100::DOUBLE AS churn_rate,
       any_value(m.auc) AS auc, any_value(m.rec) AS rec
FROM scored s CROSS JOIN metrics m
