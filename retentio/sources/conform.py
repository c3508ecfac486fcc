"""Column conforming: accepted spellings to canonical names and types.

Source sheets spell some columns in several ways. Each logical column has an
ordered list of accepted spellings; the first one present, matched exactly and
case-sensitively, wins. Renaming goes by position, because Spark compares names
case-insensitively and would find 'N_Cliente' next to 'N_cliente' ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.columns import blank_to_null

KEY_SPELLINGS = ("N_Cliente", "N_cliente", "ID_Cliente")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    spellings: tuple[str, ...]
    dtype: T.DataType
    required: bool = False


LONG = T.LongType()
TEXT = T.StringType()
TS = T.TimestampType()

# Logical columns of each source table: canonical name, accepted spellings in
# priority order, declared type and whether the table is unusable without it.
TABLE_COLUMNS: dict[str, tuple[ColumnSpec, ...]] = {
    "Clientes": (
        ColumnSpec("row_seq", ("row_seq",), LONG, True),
        ColumnSpec("N_Cliente", KEY_SPELLINGS, LONG, True),
        ColumnSpec("Estado_Cliente", ("Estado_Cliente", "Estado"), TEXT, True),
        ColumnSpec("Razon_Social", ("Razon_Social",), TEXT),
        ColumnSpec("Segmento", ("Segmento",), TEXT),
        ColumnSpec("Industria", ("Industria",), TEXT),
        ColumnSpec("Antiguedad_Anios", ("Antiguedad_Anios",), TEXT),
    ),
    "Interacciones": (
        ColumnSpec("row_seq", ("row_seq",), LONG, True),
        ColumnSpec("N_Cliente", KEY_SPELLINGS, LONG),
        ColumnSpec("Tipo_Interaccion", ("Tipo_Interaccion",), TEXT),
        ColumnSpec("Tiempo_Resolucion_Horas", ("Tiempo_Resolucion_Horas", "Tiempo"), TEXT),
        ColumnSpec("Marca_Temporal", ("Marca_Temporal",), TS),
    ),
    "Encuestas": (
        ColumnSpec("row_seq", ("row_seq",), LONG, True),
        ColumnSpec("ID_Encuesta", ("ID_Encuesta",), LONG),
        ColumnSpec("N_Cliente", KEY_SPELLINGS, LONG),
        ColumnSpec("Etapa", ("Etapa",), TEXT),
        ColumnSpec("Estado", ("Estado",), TEXT),
        ColumnSpec("Marca_Temporal", ("Marca_Temporal",), TS),
    ),
    "Preguntas": (
        ColumnSpec("row_seq", ("row_seq",), LONG, True),
        ColumnSpec("ID_Pregunta", ("ID_Pregunta",), LONG),
        ColumnSpec("Tipo_Metrica", ("Tipo_Metrica",), TEXT),
        ColumnSpec("Texto_Pregunta", ("Texto_Pregunta",), TEXT),
    ),
    "Respuestas": (
        ColumnSpec("row_seq", ("row_seq",), LONG, True),
        ColumnSpec("N_Cliente", KEY_SPELLINGS, LONG, True),
        ColumnSpec("ID_Encuesta", ("ID_Encuesta",), LONG),
        ColumnSpec("ID_Pregunta", ("ID_Pregunta",), LONG),
        ColumnSpec("Tipo_Metrica", ("Tipo_Metrica", "Tipo_metrica"), TEXT),
        ColumnSpec("Etapa", ("Etapa", "etapa"), TEXT),
        ColumnSpec("Respuesta", ("Respuesta", "Score", "Valor"), TEXT, True),
        ColumnSpec("Marca_Temporal", ("Marca_Temporal",), TS),
    ),
}


class ConformError(ValueError):
    """A required column has none of its accepted spellings."""


def resolve_columns(table: str, columns: list[str]) -> dict[str, int]:
    """Canonical name -> position of the first accepted spelling present."""
    found: dict[str, int] = {}
    missing = []
    for spec in TABLE_COLUMNS[table]:
        pos = next((columns.index(s) for s in spec.spellings if s in columns), None)
        if pos is None:
            if spec.required:
                missing.append(f"{spec.name} (accepted: {', '.join(spec.spellings)})")
            continue
        found[spec.name] = pos
    if missing:
        raise ConformError(f"{table}: missing required column(s): {'; '.join(missing)}")
    return found


def has_text_keys(schema: T.StructType) -> bool:
    """Whether the customer keys of a sheet are text, such as 'C-1001'."""
    key = next((s for s in KEY_SPELLINGS if s in schema.names), None)
    return key is not None and isinstance(schema.fields[schema.names.index(key)].dataType, T.StringType)


def declared_schema(table: str, columns: list[str], text_keys: bool = False) -> T.StructType:
    """Schema to read a file with: found spellings, declared canonical types."""
    found = resolve_columns(table, columns)
    specs = {s.name: s for s in TABLE_COLUMNS[table]}
    return T.StructType([
        T.StructField(columns[pos], TEXT if text_keys and name == "N_Cliente" else specs[name].dtype, True)
        for name, pos in sorted(found.items(), key=lambda kv: kv[1])
    ])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Canonical names and types; '' becomes null in every text column.

    Absent optional columns stay absent, so each job can apply its fallback.
    Customer keys given as text stay text.
    """
    columns = list(df.columns)
    found = resolve_columns(table, columns)
    positional = df.toDF(*[f"_c{i}" for i in range(len(columns))])
    specs = {s.name: s for s in TABLE_COLUMNS[table]}
    out = []
    for spec in TABLE_COLUMNS[table]:
        if spec.name not in found:
            continue
        c = F.col(f"_c{found[spec.name]}")
        if isinstance(spec.dtype, T.StringType) or spec.name == "N_Cliente" and has_text_keys(df.schema):
            c = blank_to_null(c.cast(TEXT))
        elif isinstance(specs[spec.name].dtype, T.TimestampType):
            c = c.cast(TS)
        else:
            c = c.cast(spec.dtype)
        out.append(c.alias(spec.name))
    return positional.select(*out)
