"""Build small raw tables for hand-computed test cases.

All rows here are made up for the tests; ids are short readable strings, not
the 32-character ids of real exports.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from martlens.sources.raw import RAW_TABLES, raw_schema, table_path

DEFAULT_TRANSLATION = [("cat_a", "a"), ("cat_b", "b"), ("cat_c", "c")]


def write_raw(spark: SparkSession, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write every raw table under ``root`` (missing ones empty) and return ``root``."""
    for name in RAW_TABLES:
        rows = tables.get(name)
        if rows is None:
            rows = DEFAULT_TRANSLATION if name == "raw_category_translation" else []
        spark.createDataFrame(rows, raw_schema(name)).coalesce(1) \
            .write.mode("overwrite").parquet(table_path(root, name))
    return root


def order(oid, cust, status="delivered", purchase="2017-01-10 10:00:00",
          delivered="2017-01-15 10:00:00", estimated="2017-01-20 00:00:00"):
    return (oid, cust, status, purchase, None, None, delivered, estimated)


def customer(cid, person, zip_="01000", city="city", state="SP"):
    return (cid, person, zip_, city, state)


def item(oid, n, product="p1", seller="s1", price="10.00", freight="1.00"):
    from decimal import Decimal
    return (oid, n, product, seller, None, Decimal(price), Decimal(freight))


def product(pid, category="cat_a"):
    return (pid, category, 10, 100, 1, None, None, None, None)


def seller(sid, zip_="02000", city="town", state="RJ"):
    return (sid, zip_, city, state)


def payment(oid, seq, kind, inst, value):
    from decimal import Decimal
    return (oid, seq, kind, inst, Decimal(value))


def review(rid, oid, score, created="2017-01-20 00:00:00"):
    return (rid, oid, score, None, None, created, None)
