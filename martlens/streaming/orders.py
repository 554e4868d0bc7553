"""Order snapshots as a stream: keep one current row per order.

Order export lines arrive in any order, repeated, and some orders arrive again
as an older snapshot. The current row of an order is the greatest under one
total order (``order_rank``): latest lifecycle time, then more filled
lifecycle timestamps, then the greater status, then the greater remaining
columns. Because the winner is a maximum, the result does not depend on
arrival order, batch boundaries or repeats.

The stream keeps the winner per order in Spark's state store (a streaming
``max`` aggregation in update mode) and writes each batch's changed orders to
an idempotent changelog; the checkpoint makes a restart resume after the last
committed batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.raw import raw_columns, raw_schema
from ..sources.staging import stage
from . import changelog

ORDER_COLUMNS = raw_columns("raw_orders")
LIFECYCLE = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
             "order_delivered_customer_date"]
REMAINING = [c for c in ORDER_COLUMNS if c not in ("order_id", "order_status")]


def order_rank() -> Column:
    """Struct whose maximum picks an order's current row (all columns carried along)."""
    filled = sum(F.col(c).isNotNull().cast("int") for c in LIFECYCLE)
    return F.struct(
        F.greatest(*[F.col(c) for c in LIFECYCLE]).alias("_latest"),
        filled.alias("_filled"),
        F.col("order_status"),
        *[F.col(c) for c in REMAINING])


def _winners(df: DataFrame) -> DataFrame:
    return df.where(F.col("order_id").isNotNull()) \
        .groupBy("order_id").agg(F.max(order_rank()).alias("_r"))


def _flatten(df: DataFrame) -> DataFrame:
    return df.select([F.col("order_id")] + [F.col(f"_r.{c}").alias(c) for c in ORDER_COLUMNS
                                            if c != "order_id"])


def current_orders(orders: DataFrame) -> DataFrame:
    """Batch form: the current row of every order in a staged orders table."""
    return _flatten(_winners(orders)).select(ORDER_COLUMNS)


def orders_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The upserted orders table: one current row per order."""
    log = changelog.read_log(spark, table_root, raw_schema("raw_orders"))
    return changelog.latest_batch_per_key(log, ["order_id"]).select(ORDER_COLUMNS)


def start_orders_upsert(spark: SparkSession, source_root: str, work_root: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the upsert stream from ``source_root``'s raw orders into ``work_root/table``.

    Progress is checkpointed in ``work_root/checkpoint``; starting again with the
    same ``work_root`` resumes where the last committed batch ended.
    """
    table_root = f"{work_root}/table"
    winners = _winners(stage(changelog.raw_stream(spark, source_root, "raw_orders",
                                                  max_files_per_trigger)))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(_flatten(batch).select(ORDER_COLUMNS), table_root, batch_id)

    writer = (winners.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", f"{work_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_orders_upsert(spark: SparkSession, source_root: str, work_root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the upsert stream over everything available and return the orders table."""
    query = start_orders_upsert(spark, source_root, work_root, max_files_per_trigger)
    query.awaitTermination()
    return orders_table(spark, f"{work_root}/table")
