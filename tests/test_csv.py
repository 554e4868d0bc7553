"""CSV exports read back exactly, including quoted line breaks, quotes and null tokens."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlens.plans.loading import load_csv_exports
from martlens.sources.csv import csv_ingest, csv_path
from martlens.sources.raw import RAW_TABLES, raw_schema, read_raw
from martlens.sources.sinks import latest_published, write_table
from martlens.sources.staging import load_staging, stage


def _to_csv(df, path):
    text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    text.coalesce(1).write.option("header", True).option("escape", '"').option("quote", '"') \
        .option("quoteAll", True).option("emptyValue", "").option("nullValue", "NULL") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def test_all_raw_tables_round_trip_through_csv(spark, odd, workdir):
    for name in RAW_TABLES:
        _to_csv(read_raw(spark, odd, name), csv_path(workdir, name))
    from_csv = load_staging(spark, workdir, fmt="csv")
    from_parquet = load_staging(spark, odd)
    assert not from_csv.missing
    for name in RAW_TABLES:
        a, b = from_csv[name], from_parquet[name]
        assert a.schema == b.schema, name
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_any_text_column_may_hold_line_breaks_and_quotes(spark, tiny, workdir):
    """Every text of every table gets a made-up end with line breaks, a quote and a comma."""
    made_up = 'a "b", c\r\nd\n'
    changed = {}
    for name in RAW_TABLES:
        raw = read_raw(spark, tiny, name).limit(50)
        changed[name] = write_table(raw.select([F.concat(F.col(c), F.lit(made_up)).alias(c) if t == "string" else F.col(c)
                                    for c, t in raw.dtypes]), f"{workdir}/{name}")
        _to_csv(changed[name], csv_path(workdir, name))
    staged = load_staging(spark, workdir, fmt="csv")
    for name, raw in changed.items():
        a, b = staged[name], stage(raw)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


def test_csv_cells(spark, workdir):
    path = os.path.join(workdir, "cells.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up rows: a quoted field with a line break and doubled quotes, a zip
        # with a leading zero, the token NA, and a number written as 40.0.
        f.write('id,zip,note,qty\n')
        f.write('a,01037,"line one\nsaid ""hi""",40.0\n')
        f.write('b,NA,,NA\n')
    schema = StructType.fromDDL("id string, zip string, note string, qty int")
    df = csv_ingest(spark, path, schema=schema)
    rows = df.orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("a", "01037", 'line one\nsaid "hi"', 40), ("b", None, None, None)]
    staged = stage(df).orderBy("id").collect()
    assert staged[0]["note"] == 'line one said "hi"'


def test_types_are_inferred_behind_missing_value_tokens(spark, workdir):
    path = os.path.join(workdir, "untyped.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("n,x,zip,flag,none,a.b\n1,NA,01037,true,,x\nNA,2.5,20000,n/a,NULL,1\n-7,1e3,,False,,2\n")
    df = csv_ingest(spark, path)
    assert [t for _, t in df.dtypes] == ["bigint", "double", "string", "boolean", "string", "string"]
    assert [tuple(r) for r in df.collect()] == [
        (1, None, "01037", True, None, "x"), (None, 2.5, "20000", None, None, "1"), (-7, 1000.0, None, False, None, "2")]


def test_no_warehouse_is_built_when_a_file_is_missing(spark, tiny, workdir):
    _to_csv(read_raw(spark, tiny, "raw_sellers"), csv_path(workdir, "raw_sellers"))
    with pytest.raises(FileNotFoundError, match="raw_orders"):
        load_csv_exports(spark, workdir, f"{workdir}/staging", f"{workdir}/builds")
    assert not os.path.exists(f"{workdir}/staging") and latest_published(spark, f"{workdir}/builds") is None
