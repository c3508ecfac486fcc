"""CSV sheets read in parts against Spark's reader of whole files."""

import pytest

from retentio.sources import records

SCHEMA = "id bigint, name string, note string, _record string"
# Made up for the test: line breaks, doubled and stray quotes, damaged and empty lines.
ROWS = ['1,"two\nlines",x', '2,plain,y', '3,"a ""b""\n\n,c",', '', '4,5" wide,"z"', '5,"odd"s,"\n"', '6,"x","end\n""quoted"""', '7,short', 'x8,"a\nb",c', '9, "no', '10,"""",k', 'id,name,note']


@pytest.fixture()
def small_parts(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("rows", [ROWS, [r for r in ROWS if "\n" not in r]])
def test_records_in_parts_are_those_of_the_whole_file(spark, tmp_dir, small_parts, rows, end):
    from pyspark.sql import types as T
    for k in range(2):
        with open(f"{tmp_dir}/{k}.csv", "w", newline="") as file:
            file.write(end.join(["id,name,note", *rows * (9 + k)]) + end)
    schema = T.StructType.fromDDL(SCHEMA)
    whole = spark.read.schema(schema).options(header=True, multiLine=True, columnNameOfCorruptRecord="_record", **records.OPTIONS).csv(tmp_dir)
    got = records.read_records(spark, tmp_dir, schema, "_record")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, whole.collect()))
    assert spark.read.text(tmp_dir).rdd.getNumPartitions() > 10
    if rows is not ROWS:
        assert got.rdd.getNumPartitions() > 10 > whole.rdd.getNumPartitions()


def test_damaged_records_of_one_file_are_found_in_parts(spark, tmp_dir, small_parts):
    from retentio.sources import tables
    with open(f"{tmp_dir}/clientes.csv", "w") as file:
        # Made up for the test: every tenth row number is damaged.
        file.write("row_seq,N_Cliente,Estado_Cliente\n" + "".join(f"{i}{'x' * (i % 10 == 0)},C-{i},Activo\n" for i in range(60)))
    damaged = tables.damaged_records(spark, tmp_dir, "Clientes")
    assert damaged.rdd.getNumPartitions() > 5
    assert sorted((r.row_text, r.reason) for r in damaged.collect()) == sorted((f"{i}x", "row_seq") for i in range(0, 60, 10))
    assert tables.read_table(spark, tmp_dir, "Clientes", "csv").count() == 54
