"""Running daily delivered sales from order items arriving as a stream.

The stream keeps every item once: items already seen are dropped (stateful
de-duplication on order and item number, however late a repeat comes), and each
micro-batch writes its new items to its own folder of the item log, so a replayed
batch rewrites its own rows. Whether an item counts, and on which day, depends on
its order's current row, which may change after the item arrived. The daily totals
are therefore taken from the whole item log and the current orders after each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.exprs import parse_ts
from ..sources.sinks import write_table
from ..sources.staging import stage
from . import changelog
from .orders import run_orders_upsert

ITEM_DDL = "order_id string, order_item_id int, value decimal(13,2)"


def delivered_order_dates(orders: DataFrame) -> DataFrame:
    """Orders whose current status is exactly 'delivered', with their purchase date."""
    return orders.where(F.col("order_status") == "delivered").select(
        "order_id", F.to_date(parse_ts("order_purchase_timestamp")).alias("purchase_date"))


def daily_totals(items: DataFrame) -> DataFrame:
    """Distinct orders, items and item value (price + freight) per purchase date."""
    return items.groupBy("purchase_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum("value").cast("decimal(22,2)").alias("revenue"))


def start_item_log(spark: SparkSession, source_root: str, work_root: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that adds the new items of ``source_root`` to the item log."""
    items = stage(changelog.raw_stream(spark, source_root, "raw_order_items", max_files_per_trigger))
    new_items = items.where(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull()) \
        .dropDuplicates(["order_id", "order_item_id"]) \
        .select("order_id", "order_item_id", (F.col("price") + F.col("freight_value")).alias("value"))
    writer = (new_items.writeStream.outputMode("append")
              .foreachBatch(lambda batch, batch_id: changelog.write_batch(batch, f"{work_root}/items", batch_id))
              .option("checkpointLocation", f"{work_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def refresh_daily_sales(spark: SparkSession, orders: DataFrame, work_root: str) -> DataFrame:
    """Rewrite the daily totals from the item log and the given current orders."""
    items = changelog.read_log(spark, f"{work_root}/items", StructType.fromDDL(ITEM_DDL))
    totals = daily_totals(items.join(delivered_order_dates(orders), "order_id"))
    return write_table(totals, f"{work_root}/daily")


def run_daily_sales(spark: SparkSession, source_root: str, work_root: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the orders table up to date from its stream, then the item log from its own,
    and return the daily totals."""
    orders = run_orders_upsert(spark, source_root, f"{work_root}/orders", max_files_per_trigger)
    start_item_log(spark, source_root, work_root, max_files_per_trigger).awaitTermination()
    return refresh_daily_sales(spark, orders, work_root)
