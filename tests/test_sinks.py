"""CSV exports round-trip with accents, commas, quotes, line breaks and spaces."""

from retentio.sources.sinks import read_csv, write_csv

# Company names made up for the test, chosen to stress CSV quoting.
NAMES = ['Ñandú, Cía. "Sur"', "  Spaces kept  ", "Línea\nnueva", None, "Plain", '"', ","]


def test_round_trip(spark, tmp_dir):
    rows = [(i, name, float(i) / 3, i % 2) for i, name in enumerate(NAMES)]
    df = spark.createDataFrame(rows, "row_seq bigint, Razon_Social string, Prob_Churn double, Churn int")
    path = write_csv(df.orderBy("row_seq"), f"{tmp_dir}/out")
    back = read_csv(spark, path, df.schema).orderBy("row_seq").collect()
    assert [tuple(r) for r in back] == rows


def test_single_file_and_header(spark, tmp_dir):
    import glob
    df = spark.range(50).selectExpr("id AS row_seq", "cast(id AS string) AS name").repartition(5)
    path = write_csv(df.orderBy("row_seq"), f"{tmp_dir}/single")
    parts = glob.glob(f"{path}/part-*.csv")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "row_seq,name"
    assert [int(x.split(",")[0]) for x in lines[1:]] == list(range(50))
