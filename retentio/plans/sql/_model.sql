-- include: features
,
model_input AS (
    SELECT row_seq, N_Cliente, Churn,
           COALESCE(NPS_Promedio::DOUBLE, 0::DOUBLE) AS NPS_Promedio,
           COALESCE(NPS_Minimo::DOUBLE, 0::DOUBLE) AS NPS_Minimo,
           COALESCE(NPS_Maximo::DOUBLE, 0::DOUBLE) AS NPS_Maximo,
           COALESCE(NPS_Ultimo::DOUBLE, 0::DOUBLE) AS NPS_Ultimo,
           COALESCE(NPS_Std::DOUBLE, 0::DOUBLE) AS NPS_Std,
           COALESCE(CSAT_Promedio::DOUBLE, 0::DOUBLE) AS CSAT_Promedio,
           COALESCE(CSAT_Minimo::DOUBLE, 0::DOUBLE) AS CSAT_Minimo,
           COALESCE(CSAT_PctPos::DOUBLE, 0::DOUBLE) AS CSAT_PctPos,
           COALESCE(NPS_Come::DOUBLE, 0::DOUBLE) AS NPS_Come,
           COALESCE(NPS_Impl::DOUBLE, 0::DOUBLE) AS NPS_Impl,
           COALESCE(NPS_Inci::DOUBLE, 0::DOUBLE) AS NPS_Inci,
           COALESCE(CSAT_Come::DOUBLE, 0::DOUBLE) AS CSAT_Come,
           COALESCE(CSAT_Impl::DOUBLE, 0::DOUBLE) AS CSAT_Impl,
           COALESCE(CSAT_Inci::DOUBLE, 0::DOUBLE) AS CSAT_Inci,
           COALESCE(N_Incidentes::DOUBLE, 0::DOUBLE) AS N_Incidentes,
           COALESCE(Ratio_Incidentes::DOUBLE, 0::DOUBLE) AS Ratio_Incidentes,
           COALESCE(Tiempo_Prom::DOUBLE, 0::DOUBLE) AS Tiempo_Prom,
           COALESCE(Tiempo_Max::DOUBLE, 0::DOUBLE) AS Tiempo_Max,
           COALESCE(Pct_Fuera_SLA::DOUBLE, 0::DOUBLE) AS Pct_Fuera_SLA,
           COALESCE(Tasa_Respuesta::DOUBLE, 0::DOUBLE) AS Tasa_Respuesta,
           COALESCE(Antiguedad_Anios::DOUBLE, 0::DOUBLE) AS Antiguedad_Anios,
           COALESCE(Seg_PYME::DOUBLE, 0::DOUBLE) AS Seg_PYME
    FROM features
),
moments AS (
    SELECT avg(NPS_Promedio) AS m_NPS_Promedio, stddev_pop(NPS_Promedio) AS s_NPS_Promedio,
           avg(NPS_Minimo) AS m_NPS_Minimo, stddev_pop(NPS_Minimo) AS s_NPS_Minimo,
           avg(NPS_Maximo) AS m_NPS_Maximo, stddev_pop(NPS_Maximo) AS s_NPS_Maximo,
           avg(NPS_Ultimo) AS m_NPS_Ultimo, stddev_pop(NPS_Ultimo) AS s_NPS_Ultimo,
           avg(NPS_Std) AS m_NPS_Std, stddev_pop(NPS_Std) AS s_NPS_Std,
           avg(CSAT_Promedio) AS m_CSAT_Promedio, stddev_pop(CSAT_Promedio) AS s_CSAT_Promedio,
           avg(CSAT_Minimo) AS m_CSAT_Minimo, stddev_pop(CSAT_Minimo) AS s_CSAT_Minimo,
           avg(CSAT_PctPos) AS m_CSAT_PctPos, stddev_pop(CSAT_PctPos) AS s_CSAT_PctPos,
           avg(NPS_Come) AS m_NPS_Come, stddev_pop(NPS_Come) AS s_NPS_Come,
           avg(NPS_Impl) AS m_NPS_Impl, stddev_pop(NPS_Impl) AS s_NPS_Impl,
           avg(NPS_Inci) AS m_NPS_Inci, stddev_pop(NPS_Inci) AS s_NPS_Inci,
           avg(CSAT_Come) AS m_CSAT_Come, stddev_pop(CSAT_Come) AS s_CSAT_Come,
           avg(CSAT_Impl) AS m_CSAT_Impl, stddev_pop(CSAT_Impl) AS s_CSAT_Impl,
           avg(CSAT_Inci) AS m_CSAT_Inci, stddev_pop(CSAT_Inci) AS s_CSAT_Inci,
           avg(N_Incidentes) AS m_N_Incidentes, stddev_pop(N_Incidentes) AS s_N_Incidentes,
           avg(Ratio_Incidentes) AS m_Ratio_Incidentes, stddev_pop(Ratio_Incidentes) AS s_Ratio_Incidentes,
           avg(Tiempo_Prom) AS m_Tiempo_Prom, stddev_pop(Tiempo_Prom) AS s_Tiempo_Prom,
           avg(Tiempo_Max) AS m_Tiempo_Max, stddev_pop(Tiempo_Max) AS s_Tiempo_Max,
           avg(Pct_Fuera_SLA) AS m_Pct_Fuera_SLA, stddev_pop(Pct_Fuera_SLA) AS s_Pct_Fuera_SLA,
           avg(Tasa_Respuesta) AS m_Tasa_Respuesta, stddev_pop(Tasa_Respuesta) AS s_Tasa_Respuesta,
           avg(Antiguedad_Anios) AS m_Antiguedad_Anios, stddev_pop(Antiguedad_Anios) AS s_Antiguedad_Anios,
           avg(Seg_PYME) AS m_Seg_PYME, stddev_pop(Seg_PYME) AS s_Seg_PYME
    FROM model_input
),
design AS (
    SELECT i.row_seq, i.N_Cliente, i.Churn, i.Churn::DOUBLE AS y,
           [1::DOUBLE,
            (i.NPS_Promedio - m.m_NPS_Promedio) / (m.s_NPS_Promedio + 1e-8),
            (i.NPS_Minimo - m.m_NPS_Minimo) / (m.s_NPS_Minimo + 1e-8),
            (i.NPS_Maximo - m.m_NPS_Maximo) / (m.s_NPS_Maximo + 1e-8),
            (i.NPS_Ultimo - m.m_NPS_Ultimo) / (m.s_NPS_Ultimo + 1e-8),
            (i.NPS_Std - m.m_NPS_Std) / (m.s_NPS_Std + 1e-8),
            (i.CSAT_Promedio - m.m_CSAT_Promedio) / (m.s_CSAT_Promedio + 1e-8),
            (i.CSAT_Minimo - m.m_CSAT_Minimo) / (m.s_CSAT_Minimo + 1e-8),
            (i.CSAT_PctPos - m.m_CSAT_PctPos) / (m.s_CSAT_PctPos + 1e-8),
            (i.NPS_Come - m.m_NPS_Come) / (m.s_NPS_Come + 1e-8),
            (i.NPS_Impl - m.m_NPS_Impl) / (m.s_NPS_Impl + 1e-8),
            (i.NPS_Inci - m.m_NPS_Inci) / (m.s_NPS_Inci + 1e-8),
            (i.CSAT_Come - m.m_CSAT_Come) / (m.s_CSAT_Come + 1e-8),
            (i.CSAT_Impl - m.m_CSAT_Impl) / (m.s_CSAT_Impl + 1e-8),
            (i.CSAT_Inci - m.m_CSAT_Inci) / (m.s_CSAT_Inci + 1e-8),
            (i.N_Incidentes - m.m_N_Incidentes) / (m.s_N_Incidentes + 1e-8),
            (i.Ratio_Incidentes - m.m_Ratio_Incidentes) / (m.s_Ratio_Incidentes + 1e-8),
            (i.Tiempo_Prom - m.m_Tiempo_Prom) / (m.s_Tiempo_Prom + 1e-8),
            (i.Tiempo_Max - m.m_Tiempo_Max) / (m.s_Tiempo_Max + 1e-8),
            (i.Pct_Fuera_SLA - m.m_Pct_Fuera_SLA) / (m.s_Pct_Fuera_SLA + 1e-8),
            (i.Tasa_Respuesta - m.m_Tasa_Respuesta) / (m.s_Tasa_Respuesta + 1e-8),
            (i.Antiguedad_Anios - m.m_Antiguedad_Anios) / (m.s_Antiguedad_Anios + 1e-8),
            (i.Seg_PYME - m.m_Seg_PYME) / (m.s_Seg_PYME + 1e-8)] AS x
    FROM model_input i CROSS JOIN moments m
),
design_counts AS (SELECT count(*)::DOUBLE AS n, sum(y) AS pos FROM design),
training AS (
    -- One row per full-batch step, all three members advanced together.
    WITH RECURSIVE steps(step, w1, w2, w3) AS (
        SELECT 0, list_transform(range(23), lambda i: 0::DOUBLE), list_transform(range(23), lambda i: 0::DOUBLE), list_transform(range(23), lambda i: 0::DOUBLE)
        UNION ALL
        SELECT step + 1,
            CASE WHEN step < 1000 THEN [
                w1[1] - 0.08 * (g1_0 / n),
                w1[2] - 0.08 * (g1_1 / n + 2 * 0.02 * w1[2]),
                w1[3] - 0.08 * (g1_2 / n + 2 * 0.02 * w1[3]),
                w1[4] - 0.08 * (g1_3 / n + 2 * 0.02 * w1[4]),
                w1[5] - 0.08 * (g1_4 / n + 2 * 0.02 * w1[5]),
                w1[6] - 0.08 * (g1_5 / n + 2 * 0.02 * w1[6]),
                w1[7] - 0.08 * (g1_6 / n + 2 * 0.02 * w1[7]),
                w1[8] - 0.08 * (g1_7 / n + 2 * 0.02 * w1[8]),
                w1[9] - 0.08 * (g1_8 / n + 2 * 0.02 * w1[9]),
                w1[10] - 0.08 * (g1_9 / n + 2 * 0.02 * w1[10]),
                w1[11] - 0.08 * (g1_10 / n + 2 * 0.02 * w1[11]),
                w1[12] - 0.08 * (g1_11 / n + 2 * 0.02 * w1[12]),
                w1[13] - 0.08 * (g1_12 / n + 2 * 0.02 * w1[13]),
                w1[14] - 0.08 * (g1_13 / n + 2 * 0.02 * w1[14]),
                w1[15] - 0.08 * (g1_14 / n + 2 * 0.02 * w1[15]),
                w1[16] - 0.08 * (g1_15 / n + 2 * 0.02 * w1[16]),
                w1[17] - 0.08 * (g1_16 / n + 2 * 0.02 * w1[17]),
                w1[18] - 0.08 * (g1_17 / n + 2 * 0.02 * w1[18]),
                w1[19] - 0.08 * (g1_18 / n + 2 * 0.02 * w1[19]),
                w1[20] - 0.08 * (g1_19 / n + 2 * 0.02 * w1[20]),
                w1[21] - 0.08 * (g1_20 / n + 2 * 0.02 * w1[21]),
                w1[22] - 0.08 * (g1_21 / n + 2 * 0.02 * w1[22]),
                w1[23] - 0.08 * (g1_22 / n + 2 * 0.02 * w1[23])] ELSE w1 END AS w1,
            CASE WHEN step < 1200 THEN [
                w2[1] - 0.05 * (g2_0 / n),
                w2[2] - 0.05 * (g2_1 / n + 2 * 0.003 * w2[2]),
                w2[3] - 0.05 * (g2_2 / n + 2 * 0.003 * w2[3]),
                w2[4] - 0.05 * (g2_3 / n + 2 * 0.003 * w2[4]),
                w2[5] - 0.05 * (g2_4 / n + 2 * 0.003 * w2[5]),
                w2[6] - 0.05 * (g2_5 / n + 2 * 0.003 * w2[6]),
                w2[7] - 0.05 * (g2_6 / n + 2 * 0.003 * w2[7]),
                w2[8] - 0.05 * (g2_7 / n + 2 * 0.003 * w2[8]),
                w2[9] - 0.05 * (g2_8 / n + 2 * 0.003 * w2[9]),
                w2[10] - 0.05 * (g2_9 / n + 2 * 0.003 * w2[10]),
                w2[11] - 0.05 * (g2_10 / n + 2 * 0.003 * w2[11]),
                w2[12] - 0.05 * (g2_11 / n + 2 * 0.003 * w2[12]),
                w2[13] - 0.05 * (g2_12 / n + 2 * 0.003 * w2[13]),
                w2[14] - 0.05 * (g2_13 / n + 2 * 0.003 * w2[14]),
                w2[15] - 0.05 * (g2_14 / n + 2 * 0.003 * w2[15]),
                w2[16] - 0.05 * (g2_15 / n + 2 * 0.003 * w2[16]),
                w2[17] - 0.05 * (g2_16 / n + 2 * 0.003 * w2[17]),
                w2[18] - 0.05 * (g2_17 / n + 2 * 0.003 * w2[18]),
                w2[19] - 0.05 * (g2_18 / n + 2 * 0.003 * w2[19]),
                w2[20] - 0.05 * (g2_19 / n + 2 * 0.003 * w2[20]),
                w2[21] - 0.05 * (g2_20 / n + 2 * 0.003 * w2[21]),
                w2[22] - 0.05 * (g2_21 / n + 2 * 0.003 * w2[22]),
                w2[23] - 0.05 * (g2_22 / n + 2 * 0.003 * w2[23])] ELSE w2 END AS w2,
            CASE WHEN step < 1000 THEN [
                w3[1] - 0.06 * (g3_0 / (n + pos)),
                w3[2] - 0.06 * (g3_1 / (n + pos) + 2 * 0.01 * w3[2]),
                w3[3] - 0.06 * (g3_2 / (n + pos) + 2 * 0.01 * w3[3]),
                w3[4] - 0.06 * (g3_3 / (n + pos) + 2 * 0.01 * w3[4]),
                w3[5] - 0.06 * (g3_4 / (n + pos) + 2 * 0.01 * w3[5]),
                w3[6] - 0.06 * (g3_5 / (n + pos) + 2 * 0.01 * w3[6]),
                w3[7] - 0.06 * (g3_6 / (n + pos) + 2 * 0.01 * w3[7]),
                w3[8] - 0.06 * (g3_7 / (n + pos) + 2 * 0.01 * w3[8]),
                w3[9] - 0.06 * (g3_8 / (n + pos) + 2 * 0.01 * w3[9]),
                w3[10] - 0.06 * (g3_9 / (n + pos) + 2 * 0.01 * w3[10]),
                w3[11] - 0.06 * (g3_10 / (n + pos) + 2 * 0.01 * w3[11]),
                w3[12] - 0.06 * (g3_11 / (n + pos) + 2 * 0.01 * w3[12]),
                w3[13] - 0.06 * (g3_12 / (n + pos) + 2 * 0.01 * w3[13]),
                w3[14] - 0.06 * (g3_13 / (n + pos) + 2 * 0.01 * w3[14]),
                w3[15] - 0.06 * (g3_14 / (n + pos) + 2 * 0.01 * w3[15]),
                w3[16] - 0.06 * (g3_15 / (n + pos) + 2 * 0.01 * w3[16]),
                w3[17] - 0.06 * (g3_16 / (n + pos) + 2 * 0.01 * w3[17]),
                w3[18] - 0.06 * (g3_17 / (n + pos) + 2 * 0.01 * w3[18]),
                w3[19] - 0.06 * (g3_18 / (n + pos) + 2 * 0.01 * w3[19]),
                w3[20] - 0.06 * (g3_19 / (n + pos) + 2 * 0.01 * w3[20]),
                w3[21] - 0.06 * (g3_20 / (n + pos) + 2 * 0.01 * w3[21]),
                w3[22] - 0.06 * (g3_21 / (n + pos) + 2 * 0.01 * w3[22]),
                w3[23] - 0.06 * (g3_22 / (n + pos) + 2 * 0.01 * w3[23])] ELSE w3 END AS w3
        FROM (
            SELECT step, any_value(w1) AS w1, any_value(w2) AS w2, any_value(w3) AS w3,
                   any_value(n) AS n, any_value(pos) AS pos,
               sum(1 * (p1 - y) * x[1]) AS g1_0,
               sum(1 * (p1 - y) * x[2]) AS g1_1,
               sum(1 * (p1 - y) * x[3]) AS g1_2,
               sum(1 * (p1 - y) * x[4]) AS g1_3,
               sum(1 * (p1 - y) * x[5]) AS g1_4,
               sum(1 * (p1 - y) * x[6]) AS g1_5,
               sum(1 * (p1 - y) * x[7]) AS g1_6,
               sum(1 * (p1 - y) * x[8]) AS g1_7,
               sum(1 * (p1 - y) * x[9]) AS g1_8,
               sum(1 * (p1 - y) * x[10]) AS g1_9,
               sum(1 * (p1 - y) * x[11]) AS g1_10,
               sum(1 * (p1 - y) * x[12]) AS g1_11,
               sum(1 * (p1 - y) * x[13]) AS g1_12,
               sum(1 * (p1 - y) * x[14]) AS g1_13,
               sum(1 * (p1 - y) * x[15]) AS g1_14,
               sum(1 * (p1 - y) * x[16]) AS g1_15,
               sum(1 * (p1 - y) * x[17]) AS g1_16,
               sum(1 * (p1 - y) * x[18]) AS g1_17,
               sum(1 * (p1 - y) * x[19]) AS g1_18,
               sum(1 * (p1 - y) * x[20]) AS g1_19,
               sum(1 * (p1 - y) * x[21]) AS g1_20,
               sum(1 * (p1 - y) * x[22]) AS g1_21,
               sum(1 * (p1 - y) * x[23]) AS g1_22,
               sum(1 * (p2 - y) * x[1]) AS g2_0,
               sum(1 * (p2 - y) * x[2]) AS g2_1,
               sum(1 * (p2 - y) * x[3]) AS g2_2,
               sum(1 * (p2 - y) * x[4]) AS g2_3,
               sum(1 * (p2 - y) * x[5]) AS g2_4,
               sum(1 * (p2 - y) * x[6]) AS g2_5,
               sum(1 * (p2 - y) * x[7]) AS g2_6,
               sum(1 * (p2 - y) * x[8]) AS g2_7,
               sum(1 * (p2 - y) * x[9]) AS g2_8,
               sum(1 * (p2 - y) * x[10]) AS g2_9,
               sum(1 * (p2 - y) * x[11]) AS g2_10,
               sum(1 * (p2 - y) * x[12]) AS g2_11,
               sum(1 * (p2 - y) * x[13]) AS g2_12,
               sum(1 * (p2 - y) * x[14]) AS g2_13,
               sum(1 * (p2 - y) * x[15]) AS g2_14,
               sum(1 * (p2 - y) * x[16]) AS g2_15,
               sum(1 * (p2 - y) * x[17]) AS g2_16,
               sum(1 * (p2 - y) * x[18]) AS g2_17,
               sum(1 * (p2 - y) * x[19]) AS g2_18,
               sum(1 * (p2 - y) * x[20]) AS g2_19,
               sum(1 * (p2 - y) * x[21]) AS g2_20,
               sum(1 * (p2 - y) * x[22]) AS g2_21,
               sum(1 * (p2 - y) * x[23]) AS g2_22,
               sum((1 + y) * (p3 - y) * x[1]) AS g3_0,
               sum((1 + y) * (p3 - y) * x[2]) AS g3_1,
               sum((1 + y) * (p3 - y) * x[3]) AS g3_2,
               sum((1 + y) * (p3 - y) * x[4]) AS g3_3,
               sum((1 + y) * (p3 - y) * x[5]) AS g3_4,
               sum((1 + y) * (p3 - y) * x[6]) AS g3_5,
               sum((1 + y) * (p3 - y) * x[7]) AS g3_6,
               sum((1 + y) * (p3 - y) * x[8]) AS g3_7,
               sum((1 + y) * (p3 - y) * x[9]) AS g3_8,
               sum((1 + y) * (p3 - y) * x[10]) AS g3_9,
               sum((1 + y) * (p3 - y) * x[11]) AS g3_10,
               sum((1 + y) * (p3 - y) * x[12]) AS g3_11,
               sum((1 + y) * (p3 - y) * x[13]) AS g3_12,
               sum((1 + y) * (p3 - y) * x[14]) AS g3_13,
               sum((1 + y) * (p3 - y) * x[15]) AS g3_14,
               sum((1 + y) * (p3 - y) * x[16]) AS g3_15,
               sum((1 + y) * (p3 - y) * x[17]) AS g3_16,
               sum((1 + y) * (p3 - y) * x[18]) AS g3_17,
               sum((1 + y) * (p3 - y) * x[19]) AS g3_18,
               sum((1 + y) * (p3 - y) * x[20]) AS g3_19,
               sum((1 + y) * (p3 - y) * x[21]) AS g3_20,
               sum((1 + y) * (p3 - y) * x[22]) AS g3_21,
               sum((1 + y) * (p3 - y) * x[23]) AS g3_22
            FROM (SELECT s.*, d.x, d.y, c.n, c.pos,
                         least(greatest(1 / (1 + exp(-least(greatest(list_dot_product(w1, x), -500), 500))), 1e-10), 1 - 1e-10) AS p1,
                         least(greatest(1 / (1 + exp(-least(greatest(list_dot_product(w2, x), -500), 500))), 1e-10), 1 - 1e-10) AS p2,
                         least(greatest(1 / (1 + exp(-least(greatest(list_dot_product(w3, x), -500), 500))), 1e-10), 1 - 1e-10) AS p3
                  FROM steps s, design d, design_counts c WHERE s.step < 1200)
            GROUP BY step
        )
    )
    SELECT w1, w2, w3 FROM steps WHERE step = 1200
),
probabilities AS (
    SELECT d.row_seq, 0.25 * 1 / (1 + exp(-least(greatest(list_dot_product(t.w1, d.x), -500), 500))) + 0.35 * 1 / (1 + exp(-least(greatest(list_dot_product(t.w2, d.x), -500), 500))) + 0.40 * 1 / (1 + exp(-least(greatest(list_dot_product(t.w3, d.x), -500), 500))) AS p
    FROM design d CROSS JOIN training t
),
unranked AS (
    SELECT f.*, round_even(q.p * 100::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE AS Prob_Churn, q.p
    FROM features f JOIN probabilities q ON f.row_seq = q.row_seq
),
cutoffs AS (
    SELECT quantile_cont(p, 0.5) AS p50, quantile_cont(p, 0.75) AS p75, quantile_cont(p, 0.9) AS p90,
           count(p) AS n_rows
    FROM unranked
),
tiered AS (
    SELECT u.*, CASE WHEN u.p >= c.p90 THEN 'CRÍTICO' WHEN u.p >= c.p75 THEN 'ALTO'
                     WHEN u.p >= c.p50 THEN 'MEDIO' ELSE 'BAJO' END AS Nivel_Riesgo
    FROM unranked u CROSS JOIN cutoffs c
),
scored AS (
    SELECT row_seq, N_Cliente, Estado_Cliente, Razon_Social, Segmento, Industria, Antiguedad_Anios,
           Churn, Seg_PYME, NPS_Promedio, NPS_Minimo, NPS_Maximo, NPS_Ultimo, NPS_Std, NPS_Come,
           NPS_Impl, NPS_Inci, CSAT_Promedio, CSAT_Minimo, CSAT_PctPos, CSAT_Come, CSAT_Impl,
           CSAT_Inci, N_Incidentes, N_Total, Tiempo_Prom, Tiempo_Max, Pct_Fuera_SLA,
           Ratio_Incidentes, Tasa_Respuesta, Prob_Churn, Nivel_Riesgo,
           CASE Nivel_Riesgo
               WHEN 'CRÍTICO' THEN 'Contacto inmediato — analista senior + oferta de retención'
               WHEN 'ALTO' THEN 'Llamada proactiva del analista en las próximas 48 horas'
               WHEN 'MEDIO' THEN 'Revisar incidentes + enviar encuesta de satisfacción'
               ELSE 'Monitoreo mensual estándar' END AS Accion_Recomendada,
           CASE Nivel_Riesgo
               WHEN 'CRÍTICO' THEN 'Contacto inmediato' WHEN 'ALTO' THEN 'Llamado ejecutivo'
               WHEN 'MEDIO' THEN 'Seguimiento' ELSE 'Monitoreo normal' END AS Accion_Corta,
           p
    FROM tiered
)
