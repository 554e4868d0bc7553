"""Staging: the raw exports with the loader's cell cleaning applied.

Two cleaning rules are applied to every text cell:

* the null rule: an empty cell, or one that is exactly one of the missing
  value tokens below, becomes NULL;
* the control-character rule: every tab, CR and LF becomes one space
  (so CR LF gives two spaces); backslashes and all other characters stay.

Staging keeps every row, repeats included. Both rules are plain column
expressions, so staging is a projection Spark fuses into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .raw import RAW_TABLES, raw_schema, read_raw, read_raw_if_present

# Cell values the loader reads as missing (the default missing-value tokens
# of the CSV reader the exports were loaded with). Matched whole-cell and
# case-sensitively.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

CONTROL_CHARS = "\t\r\n"


def null_rule(c: Column) -> Column:
    """NULL for empty text and the missing-value tokens, else the text unchanged."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def control_rule(c: Column) -> Column:
    """Each tab, CR and LF becomes one space."""
    return F.translate(c, CONTROL_CHARS, " " * len(CONTROL_CHARS))


def stage(df: DataFrame) -> DataFrame:
    """Apply the null rule, then the control-character rule, to every text column."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = control_rule(null_rule(c))
        cols.append(c.alias(f.name))
    return df.select(cols)


def sanitize_cells(df: DataFrame) -> DataFrame:
    """The bulk loader's text cleaning alone: empty text to NULL, tabs and line breaks to spaces.

    Applying it twice gives the same rows as applying it once.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = control_rule(F.nullif(c, F.lit("")))
        cols.append(c.alias(f.name))
    return df.select(cols)


def staged_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw export read with its declared schema and staged."""
    return stage(read_raw(spark, root, name))


def _read_csv_if_present(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    from .csv import present_csv_tables, read_raw_csv
    return read_raw_csv(spark, root, name) if name in present_csv_tables(spark, root) else None


@dataclass
class Staging:
    """The staged raw tables of one source folder (missing tables are absent)."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    missing: tuple[str, ...] = ()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"source table {name} is missing")
        return self.tables[name]

    def or_empty(self, spark: SparkSession, name: str) -> DataFrame:
        """The staged table, or one without rows when it is missing."""
        return self.tables[name] if name in self.tables else spark.createDataFrame([], raw_schema(name))

    def require_complete(self) -> None:
        if self.missing:
            raise FileNotFoundError(
                "refusing to build from incomplete sources; missing: " + ", ".join(self.missing))


def load_staging(spark: SparkSession, root: str, names=RAW_TABLES, fmt: str = "parquet") -> Staging:
    """Stage every available raw table under ``root`` (``<name>.parquet``, or
    ``<name>.csv`` with ``fmt="csv"``); report the missing ones."""
    tables, missing = {}, []
    for name in names:
        df = read_raw_if_present(spark, root, name) if fmt == "parquet" else _read_csv_if_present(spark, root, name)
        if df is None:
            missing.append(name)
        else:
            tables[name] = stage(df)
    return Staging(tables, tuple(missing))
