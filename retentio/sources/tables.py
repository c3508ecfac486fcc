"""Finding, checking and reading the five source tables.

A source root is a directory (local, HDFS, S3, ...) holding one table per
sheet, named `<name>.parquet` or `<name>.csv`. Tables are found by their
accepted names, read with a declared schema and conformed to canonical column
names, and the run stops before any feature work when a table is missing or
empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.sources.conform import conform, declared_schema, has_text_keys
from retentio.sources.records import read_records

# Accepted names of each source table, in priority order.
TABLE_NAMES: dict[str, tuple[str, ...]] = {
    "Clientes": ("Clientes", "clientes", "CLIENTES"),
    "Interacciones": ("Interacciones", "interacciones"),
    "Encuestas": ("Encuestas", "encuestas"),
    "Preguntas": ("Preguntas", "preguntas"),
    "Respuestas": ("Respuestas", "respuestas"),
}


@dataclass(frozen=True)
class SourceTables:
    """The five conformed source tables."""

    clientes: DataFrame
    interacciones: DataFrame
    encuestas: DataFrame
    preguntas: DataFrame
    respuestas: DataFrame

    def replace(self, **changes: DataFrame) -> "SourceTables":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(changes)
        return SourceTables(**values)


class SourceCheckError(RuntimeError):
    """One or more source tables are missing or empty."""

    def __init__(self, report: list[dict], available: list[str] | None = None):
        self.report = report
        bad = [f"{r['table_name']}: {r['status']}" for r in report if r["status"] != "ok"]
        found = "" if available is None else "; available: " + (", ".join(available) or "nothing")
        super().__init__("source tables failed the load check: " + ", ".join(bad) + found)


def table_path(root: str, name: str, fmt: str) -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether a file or folder exists, asked of the Hadoop file system behind
    the path (local, HDFS, object stores); None when that API is unavailable."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
    except Exception:
        return None


def source_format(spark: SparkSession, root: str) -> str:
    """'csv' for a folder that holds sheets as CSV only, otherwise 'parquet'."""
    def holds(fmt: str) -> bool:
        return any(path_exists(spark, table_path(root, n, fmt)) for names in TABLE_NAMES.values() for n in names)

    return "csv" if not holds("parquet") and holds("csv") else "parquet"


def require_tables(spark: SparkSession, root: str, report: list[dict]) -> None:
    """Raises SourceCheckError, naming what the folder holds, unless the report is clean."""
    if report[0]["run_ok"]:
        return
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    raise SourceCheckError(report, sorted(n for n in names if not n.startswith((".", "_"))))


def source_snapshot(spark: SparkSession, root: str, fmt: str = "parquet") -> tuple:
    """Size, file count and time of every table present; differs once a table has changed."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in (n for names in TABLE_NAMES.values() for n in names):
        path = paths(table_path(root, name, fmt))
        files = path.getFileSystem(conf)
        if files.exists(path):
            content = files.getContentSummary(path)
            found.append((name, content.getLength(), content.getFileCount(), files.getFileStatus(path).getModificationTime()))
    return tuple(found)


def _file_columns(spark: SparkSession, path: str, fmt: str) -> list[str] | None:
    """Column names of a table, or None when it does not exist.

    For Parquet this reads only the footer; for CSV only the header line.
    """
    if path_exists(spark, path) is False:
        return None
    try:
        if fmt == "csv":
            header = spark.read.options(header=True, inferSchema=False).csv(path)
            return list(header.columns)
        return list(spark.read.format(fmt).load(path).columns)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def find_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet"):
    """(accepted name found, its column names), or (None, None)."""
    for name in TABLE_NAMES[table]:
        cols = _file_columns(spark, table_path(root, name, fmt), fmt)
        if cols is not None:
            return name, cols
    return None, None


# Holds the whole text of a CSV record that doesn't fit its sheet.
RECORD = "_record"


def csv_records(spark: SparkSession, path: str, table: str, columns: list[str]) -> DataFrame:
    """A CSV sheet with its declared types and RECORD, null where a record fits; customer keys stay text."""
    types = {f.name: f.dataType for f in declared_schema(table, columns, text_keys=True)}
    schema = T.StructType([*(T.StructField(c, types.get(c, T.StringType())) for c in columns), T.StructField(RECORD, T.StringType())])
    return read_records(spark, path, schema, RECORD)


FITS = f"{RECORD} IS NULL AND row_seq IS NOT NULL"


def damaged_records(spark: SparkSession, root: str, table: str) -> DataFrame:
    """sheet, row_text, reason, record: the records of a CSV sheet that are left out when it is read.

    row_text is the first field. reason is 'row_seq' where the row number is no whole
    number, 'fields' where there are more or fewer fields than in the header, 'time' where
    Marca_Temporal is not a time, and 'value' for anything else.
    """
    name, columns = find_table(spark, root, table, "csv")
    records = csv_records(spark, table_path(root, name, "csv"), table, columns)
    # A record without row number fits its types, so its text is put together again.
    text = F.coalesce(F.col(RECORD), F.to_csv(F.struct(*(F.col(c) for c in columns))))
    options = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "columnNameOfCorruptRecord": RECORD}
    fields = F.from_csv("record", ", ".join(f"`{c}` string" for c in [*columns, RECORD]), options)
    found = records.where(f"NOT ({FITS})").select(text.alias("record")).withColumn("fields", fields)
    whole = F.coalesce(F.col("fields")["row_seq"].rlike(r"^[+-]?\d+$"), F.lit(False))
    time = F.col("fields")["Marca_Temporal"] if "Marca_Temporal" in columns else F.lit(None).cast("string")
    reason = F.when(~whole, "row_seq").when(F.col("fields")[RECORD].isNotNull(), "fields").when(
        time.isNotNull() & time.try_cast("timestamp").isNull(), "time").otherwise("value")
    return found.select(F.lit(name).alias("sheet"), F.col("fields")[columns[0]].alias("row_text"), reason.alias("reason"), "record")


def quarantine_damaged(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Writes the good rows of each CSV sheet as a typed table `<out_root>/<sheet>.parquet` and returns the damaged records, as written beside them."""
    for table in TABLE_NAMES:
        name, _ = find_table(spark, root, table, "csv")
        if name is not None:
            read_table(spark, root, table, "csv").write.parquet(table_path(out_root, name, "parquet"))
            damaged_records(spark, root, table).write.mode("append").parquet(f"{out_root}/damaged")
    return spark.read.parquet(f"{out_root}/damaged")


def sheet_schema(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> T.StructType:
    """The declared types of the columns a sheet is read for, as spelled in its file."""
    name, columns = find_table(spark, root, table, fmt)
    if name is None:
        raise SourceCheckError([{"table_name": table, "status": "missing"}])
    stored = _csv_full_schema(columns) if fmt == "csv" else spark.read.format(fmt).load(table_path(root, name, fmt)).schema
    return declared_schema(table, columns, has_text_keys(stored))


def _conformed(spark: SparkSession, root: str, table: str, name: str, columns: list[str], fmt: str) -> DataFrame:
    path = table_path(root, name, fmt)
    if fmt == "csv":
        return conform(csv_records(spark, path, table, columns).where(FITS).drop(RECORD), table)
    return conform(spark.read.format(fmt).schema(sheet_schema(spark, root, table, fmt)).load(path), table)


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Reads one table by its accepted names with a declared schema, conformed.

    Damaged records of a CSV sheet are left out; damaged_records() lists them.
    """
    name, columns = find_table(spark, root, table, fmt)
    if name is None:
        raise SourceCheckError([{"table_name": table, "status": "missing"}])
    sheet = _conformed(spark, root, table, name, columns, fmt)
    if fmt == "csv" and "N_Cliente" in sheet.columns and _whole_numbers(sheet, "N_Cliente"):
        sheet = sheet.withColumn("N_Cliente", F.col("N_Cliente").cast("bigint"))
    return sheet


def _whole_numbers(df: DataFrame, column: str) -> bool:
    """Whether a text column holds nothing but whole numbers in their plain form; stops at the first other value."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.try_cast("bigint").cast("string").eqNullSafe(c)).isEmpty()


def _csv_full_schema(cols: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in cols])


SOURCE_CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("found_as", T.StringType(), True),
    T.StructField("n_rows", T.LongType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("run_ok", T.BooleanType(), False),
])


def source_report(spark: SparkSession, root: str, fmt: str = "parquet") -> list[dict]:
    """One entry per required table: accepted name found, row count, status.

    Row counts of Parquet tables come from file footers, so the check stays
    cheap at any size. Damaged records of CSV sheets don't count.
    """
    report = []
    for table in TABLE_NAMES:
        name, cols = find_table(spark, root, table, fmt)
        if name is None:
            report.append({"table_name": table, "found_as": None, "n_rows": None, "status": "missing"})
            continue
        n = _conformed(spark, root, table, name, cols, fmt).count()
        report.append({"table_name": table, "found_as": name, "n_rows": n,
                       "status": "ok" if n > 0 else "empty"})
    ok = all(r["status"] == "ok" for r in report)
    for r in report:
        r["run_ok"] = ok
    return report


def report_frame(spark: SparkSession, report: list[dict]) -> DataFrame:
    """A load report as a five-row table (table_name, found_as, n_rows, status, run_ok)."""
    rows = [(r["table_name"], r["found_as"], r["n_rows"], r["status"], r["run_ok"]) for r in report]
    return spark.createDataFrame(rows, SOURCE_CHECK_SCHEMA)


def source_load_check(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The load report of a source folder as a five-row table."""
    return report_frame(spark, source_report(spark, root, fmt))


def with_equal_keys(tables: SourceTables) -> SourceTables:
    """Customer keys as text in all tables if any of them has text keys."""
    keyed = {k: df for k in tables.__dataclass_fields__ if "N_Cliente" in (df := getattr(tables, k)).columns}
    if not any(has_text_keys(df.schema) for df in keyed.values()):
        return tables
    return tables.replace(**{k: df.withColumn("N_Cliente", df["N_Cliente"].cast("string")) for k, df in keyed.items()})


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet",
                check: bool = True) -> SourceTables:
    """Checks all five tables, then reads and conforms them.

    Raises SourceCheckError naming every missing or empty table together.
    """
    if check:
        require_tables(spark, root, source_report(spark, root, fmt))
    return with_equal_keys(SourceTables(
        clientes=read_table(spark, root, "Clientes", fmt),
        interacciones=read_table(spark, root, "Interacciones", fmt),
        encuestas=read_table(spark, root, "Encuestas", fmt),
        preguntas=read_table(spark, root, "Preguntas", fmt),
        respuestas=read_table(spark, root, "Respuestas", fmt),
    ))


def complete_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> SourceTables | None:
    """The five tables, or None if one is missing or empty. Unlike the load report, this counts no rows."""
    if any(find_table(spark, root, table, fmt)[0] is None for table in TABLE_NAMES):
        return None
    tables = load_tables(spark, root, fmt, check=False)
    return None if any(getattr(tables, name).isEmpty() for name in tables.__dataclass_fields__) else tables


def tables_from_frames(clientes: DataFrame, interacciones: DataFrame, encuestas: DataFrame,
                       preguntas: DataFrame, respuestas: DataFrame) -> SourceTables:
    """Conforms five already-loaded DataFrames (any accepted spellings)."""
    return with_equal_keys(SourceTables(
        clientes=conform(clientes, "Clientes"),
        interacciones=conform(interacciones, "Interacciones"),
        encuestas=conform(encuestas, "Encuestas"),
        preguntas=conform(preguntas, "Preguntas"),
        respuestas=conform(respuestas, "Respuestas"),
    ))


def raw_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A table exactly as stored (no conforming), for audits of raw values."""
    name, cols = find_table(spark, root, table, fmt)
    if name is None:
        raise SourceCheckError([{"table_name": table, "status": "missing"}])
    path = table_path(root, name, fmt)
    if fmt == "csv":
        return read_records(spark, path, _csv_full_schema([*cols, RECORD]), RECORD).drop(RECORD)
    return spark.read.format(fmt).load(path)


__all__ = [
    "SourceTables", "SourceCheckError", "TABLE_NAMES", "load_tables",
    "read_table", "raw_table", "source_load_check", "source_report", "tables_from_frames",
]
