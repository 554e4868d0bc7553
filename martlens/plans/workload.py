"""How many orders each seller has in hand over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import parse_ts


def order_spans(items: DataFrame, orders: DataFrame) -> DataFrame:
    """seller_id, begins and ends (NULL: still open) of every order in a seller's hands.

    ``orders`` holds one current row per order. An order is in hand from its purchase until
    the carrier takes it, or until its delivery if no carrier time is known. Cancelled and
    unavailable orders, delivered ones without either time, orders without a purchase time
    and those that end no later than they begin are left out.
    """
    times = orders.select("order_id", "order_status", parse_ts("order_purchase_timestamp").alias("begins"), F.coalesce(
        parse_ts("order_delivered_carrier_date"), parse_ts("order_delivered_customer_date")).alias("ends"))
    status = F.coalesce("order_status", F.lit(""))
    open_ = times.where(F.col("begins").isNotNull() & ~status.isin("canceled", "unavailable")
                        & F.coalesce(F.col("ends") > F.col("begins"), status != "delivered"))
    return items.where("seller_id is not null").select("seller_id", "order_id").distinct() \
        .join(open_, "order_id").select("seller_id", "begins", "ends")


def open_orders(spans: DataFrame) -> DataFrame:
    """One row per seller and longest stretch of time with an unchanged number of open orders.

    Begins and ends are swept in order of time. A seller's changes are first summed by
    month, so each month starts with the number carried over from those before it, and a
    seller with very many orders is counted month by month in parallel.
    """
    begins = spans.select("seller_id", F.col("begins").alias("valid_from"), F.lit(1).alias("change"))
    ends = spans.where("ends is not null").select("seller_id", F.col("ends").alias("valid_from"), F.lit(-1).alias("change"))
    changes = begins.unionByName(ends).groupBy("seller_id", "valid_from").agg(F.sum("change").alias("change")) \
        .where("change <> 0").withColumn("month", F.trunc("valid_from", "month"))
    by_month = Window.partitionBy("seller_id").orderBy("month")
    months = changes.groupBy("seller_id", "month").agg(F.sum("change").alias("total"), F.min("valid_from").alias("first")) \
        .select("seller_id", "month", F.lead("first").over(by_month).alias("next_month_from"),
                (F.sum("total").over(by_month) - F.col("total")).alias("carried"))
    within = Window.partitionBy("seller_id", "month").orderBy("valid_from")
    stretches = changes.join(months, ["seller_id", "month"]).select(
        "seller_id", "valid_from", F.coalesce(F.lead("valid_from").over(within), "next_month_from").alias("valid_to"),
        (F.col("carried") + F.sum("change").over(within)).alias("open_orders"))
    peaks = stretches.groupBy("seller_id").agg(F.max("open_orders").alias("peak_open_orders"))
    return stretches.join(peaks, "seller_id")
