"""Reports follow their source folder: its present rows and the columns it has."""

from retentio.plans import jobs
from retentio.plans.scoring import run_for

OTHERS = ("interacciones", "encuestas", "preguntas", "respuestas")


def test_reports_follow_rows_added_to_the_source(spark, sf0001, tmp_dir):
    customers = spark.read.parquet(f"{sf0001}/clientes.parquet")
    for t in OTHERS:
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{tmp_dir}/{t}.parquet")
    customers.filter("row_seq > 5").write.parquet(f"{tmp_dir}/clientes.parquet")

    def rows():
        loaded = {r["table_name"]: r["n_rows"] for r in jobs.source_load_check(spark, tmp_dir).collect()}
        return loaded["Clientes"], jobs.customer_base(spark, tmp_dir).count()

    before, run = rows(), run_for(spark, tmp_dir)
    assert run_for(spark, tmp_dir) is run
    customers.filter("row_seq <= 5").write.mode("append").parquet(f"{tmp_dir}/clientes.parquet")
    assert run_for(spark, tmp_dir, solver="converged").tables is not run.tables
    after = rows()
    assert before[0] == before[1] and after[0] == after[1] == customers.count() > before[0]


def test_filters_on_absent_columns_keep_everything(spark, sf0001, tmp_dir):
    for t in OTHERS:
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{tmp_dir}/{t}.parquet")
    spark.read.parquet(f"{sf0001}/clientes.parquet").drop("Segmento", "Razon_Social").write.parquet(f"{tmp_dir}/clientes.parquet")
    everyone = jobs.tier_distribution(spark, tmp_dir).collect()
    assert everyone and jobs.tier_distribution(spark, tmp_dir, "PYME").collect() == everyone
    assert jobs.alert_name_search(spark, tmp_dir, "nobody").count() == jobs.alert_list(spark, tmp_dir).count() > 0
    shown = jobs.top_alerts(spark, tmp_dir, "nobody")
    assert shown.count() == 8 and not {"Empresa", "Segmento"} & set(shown.columns)
