"""CSV files of any size read in parts, also where quoted fields hold line breaks.

Where no line ends inside a quoted field, every line is a record, and Spark's own reader can
cut the files anywhere. Otherwise it isn't known in the middle of a file whether a line
starts inside quotes. So each part of a file is numbered for both cases, and one small row
for each part then tells which case holds. Only records of several lines are put together by a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.session import materialize

# Quotes doubled, spaces kept: the way the CSV exports are written.
OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

_INNER = r'[^"]*+(?:""[^"]*+)*+'
_FIELDS = rf'(?:(?:"{_INNER}"[^,]*+|[^",][^,]*+)?+,)*+'
# Lines that end inside a quoted field, if they start outside of one or inside.
OPENS = rf'\A{_FIELDS}"{_INNER}\z'
STAYS = rf'\A{_INNER}(?:"[^,]*+,{_FIELDS}"{_INNER})?+\z'

# For both cases (0: the part starts outside quotes, 1: inside): the record a line belongs to,
# counted from 1 in its part (0: it began in an earlier part), whether the line is the
# whole record, and whether it ends inside quotes.
_NUMBERED = "file string, part long, line long, value string, " + ", ".join(f"record{k} long, whole{k} boolean, open{k} boolean" for k in (0, 1))


def _number(batches):
    at, line, record, inside = None, 0, [0, 0], [False, True]
    for batch in batches:
        out = [[] for _ in range(7)]
        for file, part, opens, stays in zip(*(batch.column(c).to_pylist() for c in ("file", "part", "opens", "stays"))):
            if (file, part) != at:
                at, line, record, inside = (file, part), 0, [0, 0], [False, True]
            line += 1
            out[0].append(line)
            for k in (0, 1):
                began = not inside[k]
                record[k] += began
                inside[k] = opens if began else stays
                for column, x in zip(out[3 * k + 1:], (record[k], began and not inside[k], inside[k])):
                    column.append(x)
        kinds = [pa.int64(), *[pa.int64(), pa.bool_(), pa.bool_()] * 2]
        line_numbers, *rest = (pa.array(x, kind) for x, kind in zip(out, kinds))
        names = ["file", "part", "line", "value", *(f"{c}{k}" for k in (0, 1) for c in ("record", "whole", "open"))]
        yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("part"), line_numbers, batch.column("value"), *rest], names)


def _starts(numbered: DataFrame) -> list[tuple]:
    """For each part of a file: whether it starts inside quotes, and the part and number of the record open there."""
    last = F.max_by(F.struct("record0", "open0", "record1", "open1"), "line").alias("last")
    starts, file, inside, record = [], None, 0, (0, 0)
    for row in sorted(numbered.groupBy("file", "part").agg(last).collect(), key=lambda r: (r["file"], r["part"])):
        if row["file"] != file:
            file, inside, record = row["file"], 0, (0, 0)
        starts.append((file, row["part"], inside, *record))
        if row["last"][f"record{inside}"]:
            record = (row["part"], row["last"][f"record{inside}"])
        inside = int(row["last"][f"open{inside}"])
    return starts


def joined_records(lines: DataFrame, line_end: str = "") -> DataFrame:
    """The records, without those of the header, of lines (file, part, value) that stand in the order of their files.

    part is where in its file a part begins. line_end is what stands before each line feed that ends a record.
    """
    flagged = lines.select("file", "part", "value", F.col("value").rlike(OPENS).alias("opens"), F.col("value").rlike(STAYS).alias("stays"))
    # Held, so that both passes see the same parts.
    numbered = materialize(flagged.mapInArrow(_number, _NUMBERED))
    starts = lines.sparkSession.createDataFrame(_starts(numbered), "file string, part long, inside int, open_part long, open_record long")
    record, whole = (F.when(F.col("inside") == 1, F.col(f"{c}1")).otherwise(F.col(f"{c}0")) for c in ("record", "whole"))
    placed = numbered.join(F.broadcast(starts), ["file", "part"]).select(
        "file", "part", "line", "value", whole.alias("whole"), F.when(record == 0, F.col("open_part")).otherwise(F.col("part")).alias("from"),
        F.when(record == 0, F.col("open_record")).otherwise(record).alias("record")).where("NOT (from = 0 AND record = 1)")
    pieces = F.array_sort(F.collect_list(F.struct("part", "line", "value")))
    several = placed.where("NOT whole").groupBy("file", "from", "record").agg(F.array_join(F.transform(pieces, lambda x: x["value"]), "\n").alias("value"))
    records = placed.where("whole").select("value").unionByName(several.select("value"))
    if line_end:
        records = records.select(F.regexp_replace("value", rf"{line_end}\z", "").alias("value"))
    return records.where("value <> ''")


def read_records(spark: SparkSession, path: str, schema: T.StructType, damaged: str) -> DataFrame:
    """The records of CSV files with a header each, typed; the column `damaged` of the schema holds the text of those that don't fit.

    A line feed outside quotes always ends a record.
    """
    options = OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": damaged}
    lines = spark.read.text(path, lineSep="\n")
    first = lines.first()
    line_end = "\r" if first and first["value"].endswith("\r") else ""
    reader = spark.read.schema(schema).options(header=True, **options)
    if first and "\r" in first["value"].removesuffix("\r"):
        # Lines that end in a carriage return alone: no part of such a file can be told from the others.
        return reader.options(multiLine=True).csv(path)
    broken = F.col("value").rlike(OPENS) | F.regexp_replace("value", rf"{line_end}\z", "").contains("\r")
    if lines.where((F.col("value").contains('"') | F.col("value").contains("\r")) & broken).isEmpty():
        return reader.csv(path)
    placed = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return joined_records(placed, line_end).select(F.from_csv("value", ddl, options).alias("r")).select("r.*")
