"""Headed CSV exports: read them into the declared raw schemas.

Exports are read with every column as text (quoted fields may hold commas,
doubled quotes and line breaks), the missing-value tokens become NULL, and
only then are number columns cast to their declared types, so a token such
as ``NA`` in a number column is a NULL rather than a parse failure. Integer
columns written as ``40.0`` are cast through decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from .raw import RAW_TABLES, raw_schema
from .sinks import path_exists
from .staging import null_rule

# How a column is recognised by its values when no types are declared. Numbers with a
# leading zero are codes and stay text.
INFERRED_TYPES = {
    "bigint": r"^-?(0|[1-9]\d{0,17})$",
    "double": r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$",
    "boolean": r"^(?i:true|false)$",
}


def csv_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.csv"


def csv_ingest(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headed CSV file or folder.

    Any text may hold line breaks, so a file can only be read from its start: every file is
    one task, and large exports are best delivered as folders of many files.

    Columns are read as text, missing-value tokens become NULL and each column is cast
    to its type in ``schema``. Without one, a column gets the first of ``INFERRED_TYPES``
    that all its values have, and is text if none fits or it has no value.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
              .option("multiLine", True).option("mode", "FAILFAST")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is None:
        return _with_inferred_types(reader.csv(path))
    text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    # Keep empty fields as empty text so the null rule sees them like any other token.
    df = reader.option("nullValue", None).option("emptyValue", "").schema(text).csv(path)
    cols = []
    for f in schema.fields:
        c = null_rule(F.col(f.name))
        if isinstance(f.dataType, StringType):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, (IntegerType, LongType)):
            cols.append(c.cast("decimal(38,10)").cast(f.dataType).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(cols)


def _with_inferred_types(text: DataFrame) -> DataFrame:
    known = text.select([null_rule(F.col(f"`{c}`")).alias(c) for c in text.columns])
    fits = known.agg(*[F.struct(F.count(f"`{c}`").alias("values"), *[
        F.count_if(F.col(f"`{c}`").rlike(pattern)).alias(name) for name, pattern in INFERRED_TYPES.items()])
        for c in text.columns]).first()
    types = [next((t for t in INFERRED_TYPES if found["values"] and found[t] == found["values"]), "string")
             for found in fits]
    return known.select([F.col(f"`{c}`").cast(t).alias(c) for c, t in zip(text.columns, types)])


def read_raw_csv(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw export from ``<root>/<name>.csv`` in its declared schema."""
    return csv_ingest(spark, csv_path(root, name), raw_schema(name))


def present_csv_tables(spark: SparkSession, root: str) -> list[str]:
    return [n for n in RAW_TABLES if path_exists(spark, csv_path(root, n))]
