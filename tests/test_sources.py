"""Finding, checking and conforming source sheets."""

import pytest
from pyspark.sql import functions as F

from retentio.operators.audits import column_profile
from retentio.sources import tables as src
from retentio.sources.conform import ConformError, conform


def write_sheets(spark, folder, names, empty=()):
    spark.createDataFrame([(1, 10, "Activo")], "row_seq bigint, N_Cliente bigint, Estado_Cliente string") \
        .write.parquet(f"{folder}/{names.get('Clientes', 'clientes')}.parquet")
    frames = {
        "Interacciones": ("row_seq bigint, N_Cliente bigint, Tipo_Interaccion string, Tiempo_Resolucion_Horas string",
                          [(1, 10, "Incidente", "5")]),
        "Encuestas": ("row_seq bigint, ID_Encuesta bigint, N_Cliente bigint, Etapa string, Estado string",
                      [(1, 7, 10, "Incidente", "Respondida")]),
        "Preguntas": ("row_seq bigint, ID_Pregunta bigint, Tipo_Metrica string", [(1, 1, "NPS")]),
        "Respuestas": ("row_seq bigint, N_Cliente bigint, ID_Encuesta bigint, ID_Pregunta bigint, Respuesta string",
                       [(1, 10, 7, 1, "9")]),
    }
    for table, (schema, rows) in frames.items():
        if names.get(table) is None and table in names:
            continue
        data = [] if table in empty else rows
        spark.createDataFrame(data, schema).write.parquet(
            f"{folder}/{names.get(table, table.lower())}.parquet")


def test_load_check_reports_all_failures(spark, tmp_dir):
    write_sheets(spark, tmp_dir, {"Clientes": "CLIENTES", "Encuestas": None}, empty=("Preguntas",))
    report = {r["table_name"]: r for r in src.source_load_check(spark, tmp_dir).collect()}
    assert report["Clientes"]["found_as"] == "CLIENTES" and report["Clientes"]["status"] == "ok"
    assert report["Encuestas"]["status"] == "missing" and report["Encuestas"]["n_rows"] is None
    assert report["Preguntas"]["status"] == "empty" and report["Preguntas"]["n_rows"] == 0
    assert not any(r["run_ok"] for r in report.values())
    with pytest.raises(src.SourceCheckError) as err:
        src.load_tables(spark, tmp_dir)
    assert "Encuestas: missing" in str(err.value) and "Preguntas: empty" in str(err.value)


def test_load_check_passes(spark, tmp_dir):
    write_sheets(spark, tmp_dir, {})
    rows = src.source_load_check(spark, tmp_dir).collect()
    assert all(r["run_ok"] and r["status"] == "ok" for r in rows)


def test_first_accepted_spelling_wins(spark):
    df = spark.createDataFrame([(1, 5, 6, "x", "y", "8", "3")],
                               "row_seq bigint, ID_Cliente bigint, N_cliente bigint, Tipo_Metrica string, "
                               "etapa string, Score string, Valor string")
    out = conform(df, "Respuestas")
    row = out.first()
    assert row["N_Cliente"] == 6          # N_cliente comes before ID_Cliente
    assert row["Respuesta"] == "8"        # Score comes before Valor
    assert row["Etapa"] == "y"


def test_case_variants_do_not_clash(spark):
    df = spark.createDataFrame([(1, 5, 6, "Inactivo")],
                               "row_seq bigint, N_Cliente bigint, N_cliente bigint, Estado string")
    assert conform(df, "Clientes").first()["N_Cliente"] == 5


def test_missing_required_column(spark):
    df = spark.createDataFrame([(1, 5)], "row_seq bigint, N_Cliente bigint")
    with pytest.raises(ConformError):
        conform(df, "Clientes")


def test_blank_becomes_null_but_spaces_stay(spark):
    df = spark.createDataFrame([(1, 5, "", " "), (2, 6, "Activo", None)],
                               "row_seq bigint, N_Cliente bigint, Estado_Cliente string, Segmento string")
    rows = conform(df, "Clientes").orderBy("row_seq").collect()
    assert rows[0]["Estado_Cliente"] is None and rows[0]["Segmento"] == " "
    assert rows[1]["Estado_Cliente"] == "Activo"


def test_csv_sources(spark, tmp_dir):
    frames = {
        "clientes": spark.createDataFrame([(1, 10, "Activo")], "row_seq bigint, N_Cliente bigint, Estado_Cliente string"),
    }
    frames["clientes"].write.options(header=True).csv(f"{tmp_dir}/clientes.csv")
    out = src.read_table(spark, tmp_dir, "Clientes", fmt="csv")
    assert out.schema["N_Cliente"].dataType.typeName() == "long"
    assert out.select(F.col("Estado_Cliente")).first()[0] == "Activo"


def test_distinct_times_do_not_depend_on_the_time_zone(spark):
    # One hour apart, yet the same wall-clock time in New York as summer time ends.
    times = spark.sql("SELECT timestamp_seconds(s) AS at FROM VALUES (1762061400L), (1762065000L), (NULL) AS t(s)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = column_profile({"visits": times}).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row["n_rows"], row["n_null"], row["n_distinct"]) == (3, 1, 2)
