"""Order lifecycle measures, latest reviews and the two fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import date_key, packed_id, parse_ts, unpacked_id, whole_days, with_packed_ids, with_unpacked_ids
from ..operators.latest import first_per_key
from ..operators.ranking import keys_in_place, source_row_ids

DELIVERY_MEASURE_COLUMNS = [
    "order_id", "order_status", "purchase_timestamp", "delivered_timestamp",
    "estimated_delivery_date", "purchase_date_key", "delivery_date_key",
    "estimated_delivery_date_key", "delivery_days_actual", "delivery_days_estimated",
    "delivery_delay_days", "is_late_delivery",
]

FACT_ORDER_COLUMNS = [
    "order_item_key", "order_id", "order_item_id", "purchase_date_key", "delivery_date_key",
    "estimated_delivery_date_key", "customer_key", "product_key", "seller_key", "status_key",
    "price", "shipping_cost", "total_order_value", "purchase_timestamp", "delivered_timestamp",
    "estimated_delivery_date", "delivery_days_actual", "delivery_days_estimated",
    "delivery_delay_days", "is_late_delivery", "review_score", "order_status_raw",
]

FACT_PAYMENT_COLUMNS = [
    "payment_key", "order_id", "purchase_date_key", "customer_key", "payment_type_key",
    "payment_sequential", "payment_installments", "payment_value",
]


def lifecycle_measures() -> dict[str, Column]:
    """Date keys, whole-day durations and the late flag, from an order's three timestamps."""
    p, d, e = F.col("purchase_timestamp"), F.col("delivered_timestamp"), F.col("estimated_delivery_date")
    return {
        "purchase_date_key": date_key(p),
        "delivery_date_key": date_key(d),
        "estimated_delivery_date_key": date_key(e),
        "delivery_days_actual": whole_days(p, d),
        "delivery_days_estimated": whole_days(p, e),
        "delivery_delay_days": whole_days(e, d),
        "is_late_delivery": d > e,
    }


def order_value() -> Column:
    """What an item costs with its shipping."""
    return (F.col("price") + F.col("shipping_cost")).cast("decimal(12,2)")


def order_times(orders: DataFrame) -> DataFrame:
    """Per staged order row (repeats kept): its status, customer_id and parsed timestamps
    (and any ``_``-prefixed helper columns of the input)."""
    purchase = parse_ts("order_purchase_timestamp")
    delivered = parse_ts("order_delivered_customer_date")
    estimated = parse_ts("order_estimated_delivery_date")
    carried = [c for c in orders.columns if c.startswith("_")]
    return orders.select(
        "order_id", "customer_id", "order_status", *carried,
        purchase.alias("purchase_timestamp"),
        delivered.alias("delivered_timestamp"),
        estimated.alias("estimated_delivery_date"))


def order_lifecycle(orders: DataFrame) -> DataFrame:
    """The rows of :func:`order_times` with their date keys, durations and late flag."""
    return order_times(orders).withColumns(lifecycle_measures())


def delivery_measures(orders: DataFrame) -> DataFrame:
    """Lifecycle measures of each staged order row, in the published column order."""
    return order_lifecycle(orders).select(DELIVERY_MEASURE_COLUMNS)


def latest_review(reviews: DataFrame) -> DataFrame:
    """Score of each order's newest review.

    The newest has the greatest creation date, an undated review counting as
    newer than any date; ties go to the lowest review_id, then the lowest score.
    """
    dated = reviews.where(F.col("order_id").isNotNull()).select(
        "order_id", packed_id(F.col("review_id")).alias("_review"), "review_score",
        parse_ts("review_creation_date").alias("_created"))
    chosen = first_per_key(dated, ["order_id"], [
        F.col("_created").desc_nulls_first(),
        unpacked_id(F.col("_review")).asc_nulls_last(),
        F.col("review_score").asc_nulls_last()])
    return chosen.select("order_id", "review_score")


def _orders_with_customer(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Order rows joined (inner) to every customer record of their (packed) customer_id.

    Orders and customer records are both order-grain, so this is a shuffle
    join; joining here, before the items, means the item table is shuffled
    only once (by order_id).
    """
    customers = with_packed_ids(dim_customer.select("customer_id", "customer_key"), "customer_id")
    return orders.join(customers, "customer_id").drop("customer_id")


def fact_orders(items: DataFrame, orders: DataFrame, reviews: DataFrame,
                dim_customer: DataFrame, dim_product: DataFrame, dim_seller: DataFrame,
                dim_order_status: DataFrame) -> DataFrame:
    """The order-item fact: every staged item joined to each row of its order,
    that order's customer records, its product, seller and status (all inner),
    and the order's latest review (left). Repeated rows multiply; every status is kept.

    Long product and seller ids give way to keys before an item meets its order, the ids left
    are packed, and what follows from other columns is added last, so the joins shuffle narrow rows."""
    statuses = dim_order_status.select(
        F.col("order_status").alias("_status"), "status_key")
    order_side = (
        _orders_with_customer(with_packed_ids(order_times(source_row_ids(orders, "_order_row")), "order_id", "customer_id"),
                              dim_customer)
        .join(statuses, F.col("order_status") == F.col("_status"))
        .join(latest_review(with_packed_ids(reviews, "order_id")), "order_id", "left")
    )
    products = with_packed_ids(dim_product.select("product_id", "product_key"), "product_id")
    sellers = with_packed_ids(dim_seller.select("seller_id", "seller_key"), "seller_id")
    joined = (
        with_packed_ids(source_row_ids(items, "_item_row"), "order_id", "product_id", "seller_id")
        .select("order_id", "order_item_id", "product_id", "seller_id", "price",
                F.col("freight_value").alias("shipping_cost"), "_item_row")
        # Sellers first: they are few, and items then carry one long id less to their products.
        .join(sellers, "seller_id").drop("seller_id")
        .join(products, "product_id").drop("product_id")
        .join(order_side, "order_id")
    )
    out = with_unpacked_ids(joined, "order_id").select(
        "order_id", "order_item_id", "customer_key", "product_key", "seller_key", "status_key",
        "price", "shipping_cost",
        "purchase_timestamp", "delivered_timestamp", "estimated_delivery_date", "review_score",
        F.col("order_status").alias("order_status_raw"), "_item_row", "_order_row")
    # Each fact row is one (item row, order row, customer record) combination.
    identity = ["_item_row", "_order_row", "customer_key"]
    return keys_in_place(out, "order_item_key", identity).withColumns(
        {**lifecycle_measures(), "total_order_value": order_value()}).select(FACT_ORDER_COLUMNS)


def fact_payments(payments: DataFrame, orders: DataFrame, dim_customer: DataFrame,
                  dim_payment_type: DataFrame) -> DataFrame:
    """The payment fact: every staged payment joined to each row of its order,
    that order's customer records and its method (all inner)."""
    order_side = _orders_with_customer(
        with_packed_ids(source_row_ids(orders, "_order_row"), "order_id", "customer_id").select(
            "order_id", "customer_id", "_order_row",
            date_key(parse_ts("order_purchase_timestamp")).alias("purchase_date_key")),
        dim_customer)
    methods = dim_payment_type
    joined = (
        with_packed_ids(source_row_ids(payments, "_pay_row"), "order_id").join(order_side, "order_id")
        .join(methods, "payment_type")
    )
    out = with_unpacked_ids(joined, "order_id").select(
        "order_id", "purchase_date_key", "customer_key", "payment_type_key",
        "payment_sequential", "payment_installments", "payment_value", "_pay_row", "_order_row")
    # Each fact row is one (payment row, order row, customer record) combination.
    identity = ["_pay_row", "_order_row", "customer_key"]
    return keys_in_place(out, "payment_key", identity).select(FACT_PAYMENT_COLUMNS)
