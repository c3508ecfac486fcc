"""Streaming jobs end equal to their batch counterparts, survive restarts and
revise answers whose survey rows arrive late."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from retentio.operators import profiles, responses
from retentio.plans.scoring import ChurnRun
from retentio.sources import tables as src
from retentio.streaming import changelog, ingest, refresh, totals

SHEETS = ("clientes", "interacciones", "encuestas", "preguntas", "respuestas")


def split_copy(spark, source, target, table, parts):
    """Writes `table` into a folder as several files, split by row_seq ranges."""
    df = spark.read.parquet(f"{source}/{table}.parquet")
    n = df.count()
    bounds = [n * i // parts for i in range(parts + 1)]
    ordered = df.orderBy("row_seq").collect()
    for i in range(parts):
        chunk = ordered[bounds[i]:bounds[i + 1]]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(f"{target}/{table}.parquet")


def rows_of(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_interaction_profile_stream_equals_batch(spark, request, which, tmp_dir):
    root = request.getfixturevalue(which)
    src_dir = f"{tmp_dir}/src"
    split_copy(spark, root, src_dir, "interacciones", 3)
    out = f"{tmp_dir}/out"
    got = ingest.streaming_interaction_profile(spark, src_dir, out)
    want = profiles.interaction_profile(src.read_table(spark, root, "Interacciones"))
    assert_same_rows(rows_of(got), rows_of(want), ["N_Cliente"], rel=1e-9)


def test_restart_adds_nothing(spark, sf0001, tmp_dir):
    src_dir = f"{tmp_dir}/src"
    split_copy(spark, sf0001, src_dir, "encuestas", 2)
    out = f"{tmp_dir}/out"
    first = rows_of(ingest.streaming_survey_status(spark, src_dir, out))
    again = rows_of(ingest.streaming_survey_status(spark, src_dir, out))
    assert_same_rows(first, again, ["ID_Encuesta"])
    want = rows_of(responses.survey_stage_lookup(src.read_table(spark, sf0001, "Encuestas")))
    assert_same_rows(first, want, ["ID_Encuesta"])


def test_new_files_after_restart(spark, sf0001, tmp_dir):
    src_dir = f"{tmp_dir}/src"
    df = spark.read.parquet(f"{sf0001}/clientes.parquet")
    df.filter("row_seq <= 120").write.parquet(f"{src_dir}/clientes.parquet")
    out = f"{tmp_dir}/out"
    ingest.streaming_customer_upsert(spark, src_dir, out)
    df.filter("row_seq > 120").write.mode("append").parquet(f"{src_dir}/clientes.parquet")
    got = rows_of(ingest.streaming_customer_upsert(spark, src_dir, out))
    c = src.read_table(spark, sf0001, "Clientes")
    last = (c.filter(F.col("N_Cliente").isNotNull()).groupBy("N_Cliente").agg(
        F.max_by(F.struct("Estado_Cliente", "Razon_Social", "Segmento", "Industria", "Antiguedad_Anios"),
                 "row_seq").alias("v"),
        F.max("row_seq").alias("last_row_seq"), F.count(F.lit(1)).alias("n_rows")))
    want = rows_of(last.select("N_Cliente", "last_row_seq", "v.*", "n_rows"))
    assert_same_rows(got, want, ["N_Cliente"])


def test_answers_revised_when_survey_rows_arrive_later(spark, sf0001, tmp_dir):
    src_dir = f"{tmp_dir}/src"
    for t in ("preguntas", "respuestas"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{src_dir}/{t}.parquet")
    enc = spark.read.parquet(f"{sf0001}/encuestas.parquet")
    enc.filter("row_seq % 2 = 0").write.parquet(f"{src_dir}/encuestas.parquet")
    out = f"{tmp_dir}/out"
    ingest.streaming_response_ingest(spark, src_dir, out)
    enc.filter("row_seq % 2 = 1").write.mode("append").parquet(f"{src_dir}/encuestas.parquet")
    got = rows_of(ingest.streaming_response_ingest(spark, src_dir, out))
    tables = src.load_tables(spark, sf0001)
    want = rows_of(responses.responses_conformed(tables).select(*responses.RESPONSES_CONFORMED_COLUMNS))
    assert_same_rows(got, want, ["row_seq"])
    quarantined = ingest.streaming_response_quarantine(spark, out).count()
    from retentio.operators import audits
    assert quarantined == audits.response_score_quarantine(tables.respuestas).count()


def test_daily_scores_match_batch_when_surveys_arrive_later(spark, sf0001, tmp_dir):
    src_dir = f"{tmp_dir}/src"
    for t in ("preguntas", "respuestas"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{src_dir}/{t}.parquet")
    enc = spark.read.parquet(f"{sf0001}/encuestas.parquet")
    enc.filter("row_seq % 2 = 0").write.parquet(f"{src_dir}/encuestas.parquet")
    early = rows_of(totals.streaming_daily_scores(spark, src_dir, f"{tmp_dir}/out"))
    enc.filter("row_seq % 2 = 1").write.mode("append").parquet(f"{src_dir}/encuestas.parquet")
    got = rows_of(totals.streaming_daily_scores(spark, src_dir, f"{tmp_dir}/out"))
    assert sum(r["n_rows"] for r in early) < sum(r["n_rows"] for r in got)
    resp = responses.responses_conformed(src.load_tables(spark, sf0001))
    from retentio.functions.columns import utc_day
    want = (resp.filter(F.col("pre_churn") & F.col("Tipo_Metrica").isin("NPS", "CSAT")
                        & F.col("Marca_Temporal").isNotNull())
            .groupBy(utc_day("Marca_Temporal").alias("day"), F.col("Tipo_Metrica").alias("metric"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("Score").alias("n_scores"),
                 F.avg("Score").alias("mean_score")))
    assert_same_rows(got, rows_of(want), ["day", "metric"], rel=1e-9)


def test_totals_follow_surveys_that_change_stage(spark, tmp_dir):
    """Three deliveries: answers first, then their surveys, then one survey sent again at another stage."""
    src_dir = f"{tmp_dir}/src"

    def deliver(table, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{src_dir}/{table}.parquet")

    def scores():
        return {(r.Etapa, r.metric): (r.n_rows, r.n_scores, r.mean_score) for r in totals.streaming_stage_score_means(spark, src_dir, f"{tmp_dir}/out").collect()}

    surveys = "row_seq long, N_Cliente long, ID_Encuesta long, Etapa string"
    deliver("preguntas", [(1, 1, "NPS"), (2, 2, "CSAT"), (3, 3, "CES")], "row_seq long, ID_Pregunta long, Tipo_Metrica string")
    answers = [(1, 10, 1, "8"), (2, 10, 1, "n/a"), (3, 10, 2, "4"), (4, 11, 1, "2"), (5, None, 1, "9"), (6, 10, None, "9"), (7, 10, 3, "1")]
    given = "row_seq long, ID_Encuesta long, ID_Pregunta long, Respuesta string, Marca_Temporal timestamp, N_Cliente long"
    deliver("respuestas", [(*a, None, 1) for a in answers], given)
    deliver("encuestas", [(1, 1, 12, "Incidente")], surveys)
    assert scores() == {}
    deliver("encuestas", [(2, 1, 10, "incidente"), (3, 1, 11, "Incidente")], surveys)
    assert scores() == {("Incidente", "NPS"): (3, 2, 5.0), ("Incidente", "CSAT"): (1, 1, 4.0)}
    deliver("encuestas", [(4, 1, 10, "Implementacion"), (5, 1, 11, "Baja")], surveys)
    deliver("respuestas", [(8, 10, 1, "7", None, 1)], given)
    assert scores() == {("Implementacion", "NPS"): (3, 2, 7.5), ("Implementacion", "CSAT"): (1, 1, 4.0)}


def test_totals_keep_no_state_per_survey_and_ignore_outdated_rows(spark, tmp_dir):
    """A survey row that comes late, but stands before the known one in its sheet, moves nothing."""
    src_dir, out = f"{tmp_dir}/src", f"{tmp_dir}/out"

    def run():
        query = totals.answer_totals_stream(spark, src_dir, out, f"{out}/_checkpoint", available_now=True)
        query.awaitTermination()
        assert not any(p["stateOperators"] for p in query.recentProgress)
        return {(r.question, r.stage): (r.n_rows, r.total) for r in changelog.current(spark, f"{out}/totals", totals.KEYS).collect() if r.n_rows}

    answers = [(n, 10 + n % 2, 1, str(n), None, 1) for n in range(1, 5)]
    spark.createDataFrame(answers, "row_seq long, ID_Encuesta long, ID_Pregunta long, Respuesta string, Marca_Temporal timestamp, N_Cliente long").write.parquet(f"{src_dir}/respuestas.parquet")
    for seq, survey, stage in [(5, 10, "Incidente"), (6, 11, "Implementacion"), (2, 10, "Implementacion"), (7, 11, "Incidente")]:
        spark.createDataFrame([(seq, 1, survey, stage)], "row_seq long, N_Cliente long, ID_Encuesta long, Etapa string").write.mode("append").parquet(f"{src_dir}/encuestas.parquet")
        got = run()
        assert got == {5: {(1, "Incidente"): (2, 6.0)}, 6: {(1, "Incidente"): (2, 6.0), (1, "Implementacion"): (2, 4.0)},
                       2: {(1, "Incidente"): (2, 6.0), (1, "Implementacion"): (2, 4.0)}, 7: {(1, "Incidente"): (4, 10.0)}}[seq]


def test_merged_logs_read_the_same(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(changelog, "MERGE_EVERY", 3)
    keyed, plain, want = f"{tmp_dir}/keyed", f"{tmp_dir}/plain", {}
    assert changelog.changes(spark, keyed) is None
    for batch in range(8):
        rows = [(k, batch * 10 + k) for k in range(batch % 4, 6)]
        want |= dict(rows)
        frame = spark.createDataFrame(rows, "key long, value long")
        # Every batch comes twice, as after a restart.
        for _ in range(2):
            changelog.write_changes(frame, keyed, batch, ["key"])
            changelog.write_changes(frame, plain, batch, [])
        assert {r.key: r.value for r in changelog.current(spark, keyed, ["key"]).collect()} == want
    assert changelog.merged_to(spark, keyed) == 5
    # Six rows of the base and those of the two batches after it.
    assert changelog.changes(spark, keyed).count() == 6 + 4 + 3
    assert changelog.current(spark, plain, []).count() == sum(6 - b % 4 for b in range(8))


@pytest.mark.parametrize("parts", [2])
def test_refresh_stream_equals_batch_run(spark, sf0001, tmp_dir, parts):
    src_dir = f"{tmp_dir}/src"
    for t in SHEETS:
        split_copy(spark, sf0001, src_dir, t, parts)
    options = {"steps": {1: 5, 2: 6, 3: 5}}
    out = f"{tmp_dir}/out"
    query = refresh.refresh_stream(spark, src_dir, out, f"{out}/_checkpoint", available_now=True,
                                   run_options=options)
    query.awaitTermination()
    got = rows_of(refresh.read_output(spark, out, "scores"))
    want = rows_of(ChurnRun(spark, src.load_tables(spark, sf0001), **options).churn_scores())
    assert_same_rows(got, want, ["row_seq"], rel=1e-9)
    alerts = refresh.read_output(spark, out, "alerts").count()
    assert alerts == sum(1 for r in want if r["Nivel_Riesgo"] in ("CRÍTICO", "ALTO"))


def test_refresh_stream_restart_loses_nothing(spark, sf0001, tmp_dir):
    src_dir = f"{tmp_dir}/src"
    halves = {}
    for t in SHEETS:
        df = spark.read.parquet(f"{sf0001}/{t}.parquet")
        cut = df.approxQuantile("row_seq", [0.5], 0.0)[0]
        halves[t] = (df.filter(F.col("row_seq") <= cut), df.filter(F.col("row_seq") > cut))
        halves[t][0].coalesce(1).write.parquet(f"{src_dir}/{t}.parquet")
    options = {"steps": {1: 4, 2: 5, 3: 4}}
    out = f"{tmp_dir}/out"
    first = refresh.refresh_stream(spark, src_dir, out, f"{out}/_checkpoint", available_now=True,
                                   run_options=options)
    first.awaitTermination()
    for t in SHEETS:
        halves[t][1].coalesce(1).write.mode("append").parquet(f"{src_dir}/{t}.parquet")
    second = refresh.refresh_stream(spark, src_dir, out, f"{out}/_checkpoint", available_now=True,
                                    run_options=options)
    second.awaitTermination()
    got = rows_of(refresh.read_output(spark, out, "scores"))
    want = rows_of(ChurnRun(spark, src.load_tables(spark, sf0001), **options).churn_scores())
    assert_same_rows(got, want, ["row_seq"], rel=1e-9)


def test_a_batch_is_taken_in_by_one_write_and_older_logs_still_count(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(changelog, "MERGE_EVERY", 2)
    columns, read = {"Clientes": ["row_seq", "Estado"], "Encuestas": ["row_seq", "Etapa"], "Preguntas": ["row_seq"]}, spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    def batch(k):
        rows = [(k, "Clientes", "Activo", None), (k, "Encuestas", None, "Incidente"), (k + 10, "Encuestas", None, None)]
        frame = spark.createDataFrame(rows, "row_seq long, _sheet string, Estado string, Etapa string")
        return frame.mapInPandas(seen, frame.schema)

    for k in (0, 1):
        changelog.write_changes(spark.createDataFrame([(k, "Activo")], "row_seq long, Estado string"), f"{tmp_dir}/received/Clientes", k, [])
    # Batch 1 had been begun before, and is replayed.
    for k in (1, 2, 3, 4, 4):
        refresh.store_batch(batch(k), tmp_dir, k)
    assert read.value == 5 * 3
    got = refresh.received_tables(spark, tmp_dir, columns)
    assert sorted(map(tuple, got["Clientes"].collect())) == [(k, "Activo") for k in range(5)]
    assert sorted(r.row_seq for r in got["Encuestas"].collect()) == [1, 2, 3, 4, 11, 12, 13, 14]
    assert got["Preguntas"] is None
