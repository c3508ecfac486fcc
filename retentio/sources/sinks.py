"""CSV exports and run publishing.

CSV files follow one set of rules in both directions: UTF-8, header row,
comma separators, quotes only where a field holds a comma, quote or line
break, quotes doubled, surrounding spaces kept and null written as an empty
unquoted field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Writes df as CSV under `path` and returns the folder written.

    With single_file the rows, already in their final order, are streamed by
    one writer into one part file (a downloadable file is inherently one
    sequential stream; rows are never held in memory). Without it every
    partition writes its own part in parallel.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads CSV written by write_csv back with a declared schema."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .schema(schema).csv(path))
