"""Loading jobs: staging with profiles, source checks, the warehouse build and its summary."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import (Rule, check_rules, null_profile, orphan_counts, table_profile,
                                 union_all)
from ..sources.raw import raw_columns
from ..sources.sinks import write_table, write_tables_concurrently
from ..sources.staging import Staging, load_staging
from . import warehouse as whm

log = logging.getLogger(__name__)

# Required columns of each raw table for its load profile; tables not listed
# require their first column.
REQUIRED_COLUMNS = {
    "raw_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "raw_order_items": ("order_id", "product_id", "seller_id", "price"),
}

# Declared key, not-null and length rules of the staged tables the warehouse is built from.
UNIQUE_KEYS = {
    "raw_orders": ("order_id",),
    "raw_customers": ("customer_id",),
    "raw_products": ("product_id",),
    "raw_sellers": ("seller_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_payments": ("order_id", "payment_sequential"),
}
NOT_NULL_COLUMNS = {
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id", "price", "freight_value"),
    "raw_customers": ("customer_id", "customer_unique_id"),
    "raw_products": ("product_id",),
    "raw_sellers": ("seller_id",),
    "raw_payments": ("order_id", "payment_sequential", "payment_installments", "payment_value"),
}
RULE_TABLES = ("raw_orders", "raw_order_items", "raw_customers", "raw_products", "raw_sellers",
               "raw_payments")
# Declared text lengths: ids 50, zip prefixes 10, cities and categories 100,
# states 5, order status and payment method 30.
ID_LENGTH, ZIP_LENGTH, NAME_LENGTH, STATE_LENGTH, CODE_LENGTH = 50, 10, 100, 5, 30

# Links the warehouse build joins on: (child table, column, parent table, column).
SOURCE_LINKS = (
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_payments", "order_id", "raw_orders", "order_id"),
    ("raw_reviews", "order_id", "raw_orders", "order_id"),
)


def length_limit(column: str) -> int | None:
    """Declared maximum length of a staged text column, or None when it has none."""
    if column.endswith("_id"):
        return ID_LENGTH
    if column.endswith("zip_code_prefix"):
        return ZIP_LENGTH
    if column.endswith("_city") or column == "product_category_name":
        return NAME_LENGTH
    if column.endswith("_state"):
        return STATE_LENGTH
    if column in ("order_status", "payment_type"):
        return CODE_LENGTH
    return None


def declared_rules(staging: Staging) -> list[Rule]:
    rules: list[Rule] = []
    for table in RULE_TABLES:
        if table not in staging.tables:
            continue
        rules.append(Rule("unique", table, UNIQUE_KEYS[table]))
        rules += [Rule("not_null", table, (c,)) for c in NOT_NULL_COLUMNS[table]]
        for f in staging[table].schema.fields:
            limit = length_limit(f.name) if f.dataType.typeName() == "string" else None
            if limit is not None:
                rules.append(Rule("max_length", table, (f.name,), limit))
    return rules


def _gathered(parts: dict[str, DataFrame], root: str | None) -> DataFrame:
    """Union of the parts; with a ``root``, each part is first computed by its own
    concurrent job and written there."""
    if root is None:
        return union_all(list(parts.values()))
    return union_all(list(write_tables_concurrently(parts, root).values()))


def check_constraints(staging: Staging, work_root: str | None = None) -> DataFrame:
    """Violations of the declared unique, not-null and length rules on staged tables."""
    rules = declared_rules(staging)
    parts = {t: check_rules(staging.tables, [r for r in rules if r.table == t])
             for t in dict.fromkeys(r.table for r in rules)}
    return _gathered(parts, work_root)


def check_foreign_keys(staging: Staging, work_root: str | None = None) -> DataFrame:
    """Orphan references on the six links the warehouse build joins on."""
    parts = {f"{c}.{cc}": orphan_counts(staging[c], cc, staging[p], pc, f"{c}.{cc}", f"{p}.{pc}")
             for c, cc, p, pc in SOURCE_LINKS if c in staging.tables and p in staging.tables}
    return _gathered(parts, work_root)


def required_columns(table: str) -> tuple[str, ...]:
    return REQUIRED_COLUMNS.get(table, (raw_columns(table)[0],))


def table_profiles(staging: Staging, required: dict[str, tuple[str, ...]] | None = None,
                   work_root: str | None = None) -> DataFrame:
    """Load profile of every staged table, with PASS/FAIL on its required columns."""
    parts = {name: table_profile(df, name, (required or {}).get(name) or required_columns(name))
             for name, df in staging.tables.items()}
    return _gathered(parts, work_root)


def null_profiles(staging: Staging, work_root: str | None = None) -> DataFrame:
    """Null count of every column of every staged table."""
    return _gathered({name: null_profile(df, name) for name, df in staging.tables.items()}, work_root)


def stage_raw_sources(spark: SparkSession, source_root: str, staging_root: str) -> DataFrame:
    """Stage every available raw table, write it to ``staging_root`` (replacing earlier
    contents) and report a profile per table. A missing table is logged and skipped."""
    staging = load_staging(spark, source_root)
    for name in staging.missing:
        log.warning("source table %s is missing; loading the others", name)
    written = write_tables_concurrently(staging.tables, staging_root)
    parts = {name: table_profile(df, name).drop("missing_columns").withColumn("status", F.lit("PASS"))
             for name, df in written.items()}
    return _gathered(parts, f"{staging_root.rstrip('/')}/_profiles")


# Folder of a build's load report.
REPORT = "_load_report"

FACT_KEY_LINKS = {
    "fact_orders": (("purchase_date_key", "dim_date", "date_key"),
                    ("delivery_date_key", "dim_date", "date_key"),
                    ("estimated_delivery_date_key", "dim_date", "date_key"),
                    ("customer_key", "dim_customer", "customer_key"),
                    ("product_key", "dim_product", "product_key"),
                    ("seller_key", "dim_seller", "seller_key"),
                    ("status_key", "dim_order_status", "status_key")),
    "fact_payments": (("purchase_date_key", "dim_date", "date_key"),
                      ("customer_key", "dim_customer", "customer_key"),
                      ("payment_type_key", "dim_payment_type", "payment_type_key")),
}

# Surrogate and natural keys each dimension must hold once, and never NULL.
DIMENSION_KEYS = {
    "dim_date": ("date_key", "full_date"),
    "dim_customer": ("customer_key",),
    "dim_product": ("product_key", "product_id"),
    "dim_seller": ("seller_key", "seller_id"),
    "dim_geography": ("geo_key", "zip_code_prefix"),
    "dim_payment_type": ("payment_type_key", "payment_type"),
    "dim_order_status": ("status_key", "order_status"),
    "fact_orders": ("order_item_key",),
    "fact_payments": ("payment_key",),
}
REQUIRED_WAREHOUSE_COLUMNS = {
    "dim_customer": ("customer_id", "customer_unique_id"),
    "fact_orders": ("order_id", "order_item_id", "price", "shipping_cost", "total_order_value"),
    "fact_payments": ("order_id", "payment_sequential", "payment_installments", "payment_value"),
}


def warehouse_report(wh: whm.Warehouse) -> DataFrame:
    """Row count and orphan foreign keys of each warehouse table."""
    parts = []
    for name in whm.TABLES:
        df = wh[name]
        rows = df.agg(F.count(F.lit(1)).alias("r")).select("r", F.lit(0).cast("bigint").alias("o"))
        orphans = [orphan_counts(df, col, wh[dim], dim_col, name, dim)
                   .select(F.lit(0).cast("bigint").alias("r"), F.col("orphan_rows").alias("o"))
                   for col, dim, dim_col in FACT_KEY_LINKS.get(name, ())]
        parts.append(union_all([rows] + orphans).agg(
            F.sum("r").cast("bigint").alias("row_count"),
            F.sum("o").cast("bigint").alias("orphan_keys"))
            .select(F.lit(name).alias("table_name"), "row_count", "orphan_keys"))
    return union_all(parts)


def warehouse_rule_violations(wh: whm.Warehouse) -> DataFrame:
    """Key uniqueness and not-null violations of the built tables."""
    rules = []
    for table, keys in DIMENSION_KEYS.items():
        for k in keys:
            rules.append(Rule("unique", table, (k,)))
            rules.append(Rule("not_null", table, (k,)))
    for table, cols in REQUIRED_WAREHOUSE_COLUMNS.items():
        rules += [Rule("not_null", table, (c,)) for c in cols]
    return check_rules(wh.tables, rules)


def _hashes(key: str) -> dict[str, Column]:
    """Two numbers, 96 bits in all, that stand for a long id where rows are only counted."""
    return {f"{key}_1": F.xxhash64(key), f"{key}_2": F.hash(key)}


def _with_hashes(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` that have all the ids, with hashes in place of them."""
    return rows.dropna(subset=list(keys)).withColumns({c: h for key in keys for c, h in _hashes(key).items()}).drop(*keys)


def _multiplied(rows: DataFrame, key: str, other: DataFrame) -> DataFrame:
    """``rows`` with its count ``n`` times the matching rows of ``other`` (none: the row goes)."""
    own = list(_hashes(key))
    matches = _with_hashes(other.select(key), key).groupBy(*own).agg(F.count(F.lit(1)).alias("_matches"))
    return rows.join(matches, own).withColumn("n", F.col("n") * F.col("_matches")).drop("_matches", *own)


def expected_rows(staging: Staging) -> DataFrame:
    """Rows that each table's sources call for: table_name, expected.

    Counted from the join keys alone, without the build's own joins and key assignment.
    """
    s = {name: staging[name].withColumn("n", F.lit(1).cast("bigint")) for name in staging.tables}
    orders = _multiplied(_with_hashes(s["raw_orders"].select("order_id", "customer_id", "order_status", "n"),
                                      "order_id", "customer_id"), "customer_id", staging["raw_customers"])
    items = _multiplied(_with_hashes(s["raw_order_items"].select("order_id", "product_id", "seller_id", "n"),
                                     "order_id", "product_id", "seller_id"), "product_id", staging["raw_products"])
    items = _multiplied(items, "seller_id", staging["raw_sellers"])
    payments = _with_hashes(s["raw_payments"].where("payment_type is not null").select("order_id", "n"), "order_id")
    # An order's rows of all three kinds are counted side by side, which needs no join.
    order = list(_hashes("order_id"))
    per_order = orders.select(*order, F.col("n").alias("orders"), F.when(F.col("order_status").isNotNull(), F.col("n")).alias("with_status")) \
        .unionByName(items.select(*order, F.col("n").alias("items")), allowMissingColumns=True) \
        .unionByName(payments.select(*order, F.col("n").alias("payments")), allowMissingColumns=True) \
        .groupBy(*order).agg(*[F.sum(c).alias(c) for c in ("orders", "with_status", "items", "payments")])
    facts = per_order.agg(F.sum(F.col("with_status") * F.col("items")).alias("fact_orders"),
                          F.sum(F.col("orders") * F.col("payments")).alias("fact_payments"))
    distinct = {"dim_geography": ("raw_geolocation", "geolocation_zip_code_prefix"),
                "dim_payment_type": ("raw_payments", "payment_type"),
                "dim_order_status": ("raw_orders", "order_status")}
    rows = {
        "dim_customer": s["raw_customers"], "dim_product": s["raw_products"], "dim_seller": s["raw_sellers"],
        **{name: s[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.lit(1).cast("bigint").alias("n"))
           for name, (table, column) in distinct.items()},
    }
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("expected")
    return union_all([df.agg(total).select(F.lit(name).alias("table_name"), "expected") for name, df in rows.items()]
                     + [facts.unpivot([], ["fact_orders", "fact_payments"], "table_name", "n")
                        .select("table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("expected"))])


def check_build(wh: whm.Warehouse, staging: Staging, report: DataFrame) -> None:
    """Refuse a build with rule violations, orphan keys or another number of rows than expected."""
    faults = {
        "rule violations": warehouse_rule_violations(wh).where(F.col("violations") > 0),
        "orphan keys": report.where(F.col("orphan_keys") > 0),
        "row counts": report.join(expected_rows(staging), "table_name").where("row_count <> expected"),
    }
    # A few rows per table at most.
    found = {name: rows for name, df in faults.items() if (rows := df.collect())}
    if found:
        raise WarehouseCheckError(f"build {wh.path} not published: {found}")


class WarehouseCheckError(RuntimeError):
    """A new build failed its checks and was not published."""


def build_warehouse(spark: SparkSession, source_root: str, builds_root: str,
                    params: whm.WarehouseParams | None = None, fmt: str = "parquet") -> DataFrame:
    """Rebuild the star schema from the raw sources, check it and publish it.

    The sources are Parquet tables, or headed CSV exports with ``fmt="csv"``.

    The build goes into a fresh folder under ``builds_root``; readers keep
    seeing the previous published build until this one passes its key,
    not-null, foreign-key and row-count checks and gets its publication marker. A stop at
    any point leaves the previous build published, and a rerun rebuilds the
    same tables (keys are assigned from the data, not from arrival order).
    Returns each table's row count and orphan keys.
    """
    wh = publish_build(spark, load_staging(spark, source_root, fmt=fmt), builds_root, params)
    return spark.read.parquet(f"{wh.path}/{REPORT}")


def publish_build(spark: SparkSession, staging: Staging, builds_root: str,
                  params: whm.WarehouseParams | None = None) -> whm.Warehouse:
    """Build all tables from staged sources into a fresh folder, check them and publish them."""
    wh = whm.materialize_build(spark, staging, whm.new_build_path(builds_root), params)
    check_and_publish(spark, wh, staging)
    return wh


def check_and_publish(spark: SparkSession, wh: whm.Warehouse, staging: Staging) -> None:
    """Write the load report of a finished build, check the build and publish it."""
    report = write_table(warehouse_report(wh).coalesce(1), f"{wh.path}/{REPORT}")
    check_build(wh, staging, report)
    whm.publish(spark, wh)


def load_csv_exports(spark: SparkSession, csv_root: str, staging_root: str, builds_root: str) -> DataFrame:
    """Build and publish the warehouse from the nine CSV exports under ``csv_root``.

    The staged tables replace those of an earlier load under ``staging_root``. A missing
    file raises FileNotFoundError before anything is written. Returns layer (staging or
    warehouse), table_name, row_count and null_cells of every staged and built table.
    """
    exports = load_staging(spark, csv_root, fmt="csv")
    exports.require_complete()
    staged = write_tables_concurrently(exports.tables, staging_root)
    wh = publish_build(spark, Staging(staged), builds_root)
    return union_all([cell_counts(df, name).select(F.lit(layer).alias("layer"), "*")
                      for layer, tables in (("staging", staged), ("warehouse", wh.tables))
                      for name, df in tables.items()])


def cell_counts(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, row_count and null_cells, the NULL cells over all columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(c) for c in df.columns]).select(
        F.lit(name).alias("table_name"), "row_count",
        (F.col("row_count") * len(df.columns) - sum(F.col(c) for c in df.columns)).alias("null_cells"))


def load_summary(wh: whm.Warehouse) -> DataFrame:
    """Row count of each warehouse table."""
    return union_all([wh[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count")
                      for name in whm.TABLES])
