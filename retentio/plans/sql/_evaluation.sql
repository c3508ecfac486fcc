-- include: model
,
keyed AS (
    SELECT row_seq, N_Cliente, Churn, p,
           ('0x' || substr(md5('42:' || CAST(row_seq AS VARCHAR)), 1, 13))::BIGINT::DOUBLE / 4503599627370496::DOUBLE AS u
    FROM scored
),
class_sizes AS (SELECT Churn, count(*) - floor(0.75 * count(*)) AS take FROM keyed GROUP BY Churn),
sample AS (
    SELECT k.row_seq, k.N_Cliente, k.Churn, k.p
    FROM (SELECT *, row_number() OVER (PARTITION BY Churn ORDER BY u, row_seq) AS rn FROM keyed) k
    JOIN class_sizes c ON k.Churn = c.Churn
    WHERE k.rn <= c.take
),
sample_totals AS (
    SELECT count(*) FILTER (WHERE Churn = 1) AS n_pos, count(*) FILTER (WHERE Churn <> 1) AS n_neg FROM sample
),
sweep AS (
    SELECT g.j, g.t, count(s.row_seq) FILTER (WHERE s.Churn = 1) AS tp, count(s.row_seq) FILTER (WHERE s.Churn <> 1) AS fp
    FROM (SELECT j::INTEGER AS j, j * (1::DOUBLE / 199) AS t FROM range(200) r(j)) g
    LEFT JOIN sample s ON s.p >= g.t
    GROUP BY g.j, g.t
),
sweep_scores AS (
    SELECT w.j, w.t, w.tp, w.fp, c.n_pos - w.tp AS fn,
           w.tp / greatest(w.tp + w.fp, 1)::DOUBLE AS prec,
           w.tp / greatest(c.n_pos, 1)::DOUBLE AS rec
    FROM sweep w CROSS JOIN sample_totals c
),
roc AS (
    SELECT g.j, g.t,
           (count(s.row_seq) FILTER (WHERE s.Churn <> 1)) / greatest(any_value(c.n_neg), 1)::DOUBLE AS fpr,
           (count(s.row_seq) FILTER (WHERE s.Churn = 1)) / greatest(any_value(c.n_pos), 1)::DOUBLE AS tpr
    FROM (SELECT j::INTEGER AS j, j * (1::DOUBLE / 99) AS t FROM range(100) r(j)) g
    CROSS JOIN sample_totals c
    LEFT JOIN sample s ON s.p >= g.t
    GROUP BY g.j, g.t
)
