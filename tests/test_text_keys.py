"""Sheets delivered as CSV and customer keys that are text."""

import pytest
from pyspark.sql import functions as F

from helpers import SHEETS, assert_same_rows
from retentio.plans import jobs
from retentio.sources.sinks import write_csv
from retentio.sources.tables import SourceCheckError


def test_features_are_the_same_from_csv_with_text_keys(spark, sf0001, tmp_dir):
    for t in SHEETS:
        sheet = spark.read.parquet(f"{sf0001}/{t}.parquet")
        if "N_Cliente" in sheet.columns:
            sheet = sheet.withColumn("N_Cliente", F.concat(F.lit("C-"), F.col("N_Cliente").cast("string")))
        write_csv(sheet, f"{tmp_dir}/{t}.csv")
    got = [r.asDict() for r in jobs.customer_features(spark, tmp_dir).collect()]
    want = [r.asDict() for r in jobs.customer_features(spark, sf0001).collect()]
    for row in want:
        row["N_Cliente"] = None if row["N_Cliente"] is None else f"C-{row['N_Cliente']}"
    assert_same_rows(got, want, ["row_seq"])


def test_text_keys_in_one_parquet_sheet_match_whole_numbers_in_others(spark, sf0001, tmp_dir):
    for t in SHEETS:
        sheet = spark.read.parquet(f"{sf0001}/{t}.parquet")
        if t == "clientes":
            sheet = sheet.withColumn("N_Cliente", F.col("N_Cliente").cast("string"))
        sheet.write.parquet(f"{tmp_dir}/{t}.parquet")
    assert dict(jobs.customer_base(spark, sf0001).dtypes)["N_Cliente"] == "bigint"
    got = jobs.interaction_profile(spark, tmp_dir)
    assert dict(got.dtypes)["N_Cliente"] == "string"
    assert got.count() == jobs.interaction_profile(spark, sf0001).count()


def test_failed_load_names_what_is_missing_and_what_is_there(spark, sf0001, tmp_dir):
    spark.read.parquet(f"{sf0001}/preguntas.parquet").write.parquet(f"{tmp_dir}/preguntas.parquet")
    with pytest.raises(SourceCheckError, match="Clientes: missing.*available: preguntas.parquet"):
        jobs.customer_base(spark, tmp_dir)
