"""Bring a published warehouse up to date with a newer export of the sources.

Every build keeps the staged tables it was made from. A newer export is compared with
them, and only what depends on a difference is computed again: dimension rows whose
content changed, and the facts of orders that a difference touches. All other rows keep
their keys.

Touched orders are known by a 32-bit mark of their id. An order that shares its mark with
a touched one is computed again for nothing, and in return the marks stay small enough to
be sent to the facts, which then need no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import union_all
from ..operators.ranking import dense_keys
from ..session import scratch_path
from ..sources.sinks import latest_published, write_table, write_tables_concurrently
from ..sources.staging import Staging, load_staging
from . import dimensions as dims
from . import facts
from . import warehouse as whm
from .loading import REPORT, check_and_publish

STAGED = "_staging"
# Generated key of each table that has one.
KEYS = {"dim_customer": "customer_key", "dim_product": "product_key", "dim_seller": "seller_key",
        "dim_geography": "geo_key", "dim_payment_type": "payment_type_key", "dim_order_status": "status_key",
        "fact_orders": "order_item_key", "fact_payments": "payment_key"}
# Natural ids of the dimension rows that facts refer to.
NATURAL_IDS = {"dim_customer": "customer_id", "dim_product": "product_id", "dim_seller": "seller_id",
               "dim_payment_type": "payment_type", "dim_order_status": "order_status"}


def load_export(spark: SparkSession, source_root: str, builds_root: str) -> DataFrame:
    """Update the warehouse published under ``builds_root`` to the sources of ``source_root``.

    Returns per table: table_name, rows_before, rows_added, rows_removed and rows_after. A
    changed row is one removed and one added; generated keys do not count as content. The
    first load builds everything. The result goes into a fresh folder and is published
    after its checks, so a stop leaves the previous tables in use and a rerun completes
    the update.
    """
    export = load_staging(spark, source_root)
    export.require_complete()
    published = latest_published(spark, builds_root)
    path = whm.new_build_path(builds_root)
    staging = Staging(write_tables_concurrently(export.tables, f"{path}/{STAGED}"))
    if published is None:
        wh = whm.materialize_build(spark, staging, path)
        check_and_publish(spark, wh, staging)
        return spark.read.parquet(f"{path}/{REPORT}").select(
            "table_name", F.lit(0).cast("bigint").alias("rows_before"), F.col("row_count").alias("rows_added"),
            F.lit(0).cast("bigint").alias("rows_removed"), F.col("row_count").alias("rows_after"))
    before = Staging({name: spark.read.schema(df.schema).parquet(f"{published}/{STAGED}/{name}")
                      for name, df in staging.tables.items()})
    wh, changes = updated(spark, whm.open_build(spark, published), before, staging, path)
    check_and_publish(spark, wh, staging)
    rows_before, rows_after = (spark.read.parquet(f"{build}/{REPORT}").select("table_name", F.col("row_count").alias(name))
                               for build, name in ((published, "rows_before"), (path, "rows_after")))
    return rows_before.join(changes, "table_name").join(rows_after, "table_name").select(
        "table_name", "rows_before", "rows_added", "rows_removed", "rows_after")


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one table holds more often than the other, once each, with the number of
    copies ``_before`` and ``_after``. Copies are counted ahead of the shuffle."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = before.select("*", one.alias("_before"), none.alias("_after")).unionByName(
        after.select("*", none.alias("_before"), one.alias("_after")))
    return both.groupBy(*before.columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after")) \
        .where("_before <> _after")


def updated(spark: SparkSession, wh: whm.Warehouse, before: Staging, after: Staging,
            path: str) -> tuple[whm.Warehouse, DataFrame]:
    """``wh``, built from ``before``, brought to the state of ``after`` in the folder ``path``,
    and the rows added and removed by table."""
    def fixed(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, scratch_path(spark, name))

    contents = {
        "dim_customer": dims.cleaned_customers(after["raw_customers"]),
        "dim_product": dims.dim_product(after["raw_products"], after["raw_category_translation"]),
        "dim_seller": dims.dim_seller(after["raw_sellers"]),
        "dim_geography": dims.dim_geography(after["raw_geolocation"]),
        "dim_payment_type": dims.dim_payment_type(after["raw_payments"]),
        "dim_order_status": dims.dim_order_status(after["raw_orders"]),
    }
    tables = {"dim_date": write_table(wh.dim_date, f"{path}/dim_date")}
    changes = {"dim_date": changed_rows(wh.dim_date, tables["dim_date"])}
    for name, content in contents.items():
        key = KEYS[name]
        old, new = wh[name].drop(key), content.drop(key)
        # Most rows stay as they are: only those with the mark of a changed one are compared in full.
        marks = fixed(_left_over(_contents(old, new, old.columns, old.columns)).sortWithinPartitions("mark"), "changed-marks")
        suspects = [df.join(marks, _mark(*old.columns) == marks["mark"], "left_semi") for df in (old, new)]
        changes[name] = fixed(changed_rows(*suspects), "changed-rows")
        tables[name] = write_table(_dimension(wh[name], changes[name], key), f"{path}/{name}")

    touched = fixed(_touched_orders(before, after, changes).sortWithinPartitions("mark"), "touched-orders")
    is_touched = _mark("order_id") == touched["mark"]
    part = {name: fixed(after[name].join(touched, is_touched, "left_semi"), "touched-rows")
            for name in ("raw_orders", "raw_order_items", "raw_payments", "raw_reviews")}
    renewed = {
        "fact_orders": facts.fact_orders(part["raw_order_items"], part["raw_orders"], part["raw_reviews"],
                                         *[tables[d] for d in whm.FACT_DIMENSIONS["fact_orders"]]),
        "fact_payments": facts.fact_payments(part["raw_payments"], part["raw_orders"],
                                             *[tables[d] for d in whm.FACT_DIMENSIONS["fact_payments"]]),
    }
    for name, new in renewed.items():
        old = wh[name].join(touched, is_touched, "left_semi")
        changes[name] = changed_rows(_with_natural_ids(old, name, wh.tables), _with_natural_ids(new, name, tables))
        kept = wh[name].join(touched, is_touched, "left_anti")
        rows = kept.unionByName(_keyed_after(wh[name], new, KEYS[name]))
        tables[name] = write_table(whm.with_year(rows), f"{path}/{name}", [whm.PARTITION_COLUMN]).select(rows.columns)
    added = F.coalesce(F.sum(F.greatest(F.col("_after") - F.col("_before"), F.lit(0))), F.lit(0))
    removed = F.coalesce(F.sum(F.greatest(F.col("_before") - F.col("_after"), F.lit(0))), F.lit(0))
    counts = union_all([df.agg(added.alias("rows_added"), removed.alias("rows_removed"))
                        .withColumn("table_name", F.lit(name)) for name, df in changes.items()])
    return whm.Warehouse(tables, path), fixed(counts, "changes")


def _keyed_after(existing: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``new`` with its keys moved behind those of ``existing``."""
    return new.withColumn(key, F.col(key) + F.lit(existing.agg(F.max(key)).first()[0] or 0))


def _dimension(existing: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Rows of unchanged content with their keys, and changed content with new ones."""
    columns = [c for c in existing.columns if c != key]
    gone = changes.where("_before > 0")
    same = reduce(lambda a, b: a & b, [existing[c].eqNullSafe(gone[c]) for c in columns])
    new = changes.where("_after > 0").select(*columns, F.explode(F.sequence(F.lit(1), F.col("_after"))).alias("_copy"))
    keyed = dense_keys(new, key, [*columns, "_copy"]).drop("_copy")
    return existing.join(gone, same, "left_anti").unionByName(_keyed_after(existing, keyed, key))


def _mark(*columns: str) -> Column:
    """A 32-bit number for an id or a row, which few others share."""
    return F.hash(*columns)


def _contents(before: DataFrame, after: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """The mark of ``by`` and the content of ``columns`` as a number for every row, negative for those of ``after``."""
    # The hash passes over NULLs, so it is told where they are.
    content = F.shiftright(F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]), 16)
    return union_all([df.select(_mark(*by).alias("mark"), value.alias("content")) for df, value in ((before, content), (after, -content))])


def _left_over(contents: DataFrame) -> DataFrame:
    """Marks whose contents differ: without changes they add up to zero. A sum too large for
    its type is NULL and counts as a change."""
    return contents.groupBy("mark").agg(F.try_sum("content").alias("sum")).where("sum is null or sum <> 0").select("mark")


def _touched_orders(before: Staging, after: Staging, changes: dict[str, DataFrame]) -> DataFrame:
    """Marks of the orders with a changed row, review, customer record, product or seller."""
    columns = {name: after[name].columns for name in ("raw_orders", "raw_order_items", "raw_payments")}
    columns["raw_reviews"] = ["order_id", "review_id", "review_score", "review_creation_date"]
    touched = [_left_over(union_all([_contents(before[name].where("order_id is not null"), after[name].where("order_id is not null"),
                                               ["order_id"], own) for name, own in columns.items()]))]
    for table, dim in (("raw_orders", "dim_customer"), ("raw_order_items", "dim_product"), ("raw_order_items", "dim_seller")):
        changed = changes[dim].select(_mark(NATURAL_IDS[dim]).alias("changed"))
        touched.append(after[table].where("order_id is not null")
                       .select(_mark("order_id").alias("mark"), _mark(NATURAL_IDS[dim]).alias("changed"))
                       .join(changed, "changed", "left_semi").select("mark"))
    return union_all(touched).distinct()


def _with_natural_ids(fact: DataFrame, name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows without generated keys: those that refer to a dimension become hashes of its natural ids."""
    for dim in whm.FACT_DIMENSIONS[name]:
        ids = tables[dim].select(KEYS[dim], F.xxhash64(NATURAL_IDS[dim]).alias(NATURAL_IDS[dim]))
        fact = fact.join(ids, KEYS[dim]).drop(KEYS[dim])
    return fact.drop(KEYS[name])
