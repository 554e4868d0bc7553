"""Logistics, seller and payment analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import as_double, count_true, count_ids, mean_of, pct, ratio, rnd, with_packed_ids, with_unpacked_ids
from ..operators.ranking import with_ntile
from .warehouse import Warehouse, calendar_months, delivered_items

MIN_SELLER_ORDERS = 5
SCORE_WEIGHTS = ("0.4", "0.3", "0.3")
# Seller tiers by composite score, highest threshold first.
SELLER_TIERS = [(4, "Gold"), (3, "Silver"), (2, "Bronze")]
LOWEST_TIER = "Needs Improvement"


def logistics_performance(wh: Warehouse) -> DataFrame:
    """Delivery speed, lateness, freight and satisfaction of arrived delivered items by customer state."""
    items = delivered_items(wh).where(F.col("delivered_timestamp").isNotNull())
    late = F.col("is_late_delivery")
    # Each item's freight-to-price ratio, rounded to ten places before averaging.
    item_ratio = F.when(F.col("price") > 0, F.round(pct(F.col("shipping_cost"), F.col("price")), 10))
    g = items.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.sum("delivery_days_actual").alias("_days"), F.count("delivery_days_actual").alias("_days_n"),
        F.sum("delivery_days_estimated").alias("_est"), F.count("delivery_days_estimated").alias("_est_n"),
        count_true(late).alias("late_deliveries"),
        F.sum(F.when(late, F.col("delivery_delay_days"))).alias("_delay"),
        F.count(F.when(late, F.col("delivery_delay_days"))).alias("_delay_n"),
        F.sum("shipping_cost").alias("_ship"),
        F.sum(item_ratio).alias("_ratio"), F.count(item_ratio).alias("_ratio_n"),
        F.sum("review_score").alias("_rev"), F.count("review_score").alias("_rev_n"))
    return g.select(
        "customer_state", "total_deliveries",
        as_double(rnd(mean_of(F.col("_days"), F.col("_days_n")), 1)).alias("avg_delivery_days"),
        as_double(rnd(mean_of(F.col("_est"), F.col("_est_n")), 1)).alias("avg_estimated_days"),
        "late_deliveries",
        as_double(rnd(pct(F.col("late_deliveries"), F.col("total_deliveries")), 2)).alias("late_delivery_pct"),
        as_double(rnd(mean_of(F.col("_delay"), F.col("_delay_n")), 1)).alias("avg_delay_days_when_late"),
        as_double(rnd(mean_of(F.col("_ship"), F.col("total_deliveries")), 2)).alias("avg_shipping_cost"),
        as_double(rnd(F.try_divide(F.col("_ratio"), F.col("_ratio_n").cast("decimal(20,0)")), 2))
        .alias("shipping_cost_ratio_pct"),
        as_double(rnd(mean_of(F.col("_rev"), F.col("_rev_n")), 2)).alias("avg_review_score"),
    ).orderBy(F.col("late_delivery_pct").desc_nulls_last(), "customer_state")


def seller_scorecard(wh: Warehouse, min_orders: int = MIN_SELLER_ORDERS,
                     weights: tuple[str, str, str] = SCORE_WEIGHTS) -> DataFrame:
    """Seller scorecard, computed once per warehouse build and parameters and reused."""
    return wh.derived(f"seller_scorecard:{min_orders}:{weights}",
                      lambda: _seller_scorecard(wh, min_orders, weights))


def _seller_scorecard(wh: Warehouse, min_orders: int,
                      weights: tuple[str, str, str]) -> DataFrame:
    """Sellers with at least ``min_orders`` delivered orders, scored in quintiles on
    revenue, review and on-time delivery, with a weighted composite and a tier.

    Distinct counts per seller use Spark's distinct aggregation, which first
    groups by (seller, value): a seller holding a large share of the items is
    spread over many tasks there, and the per-seller step is combined map-side.
    """
    items = with_packed_ids(delivered_items(wh), "seller_id")
    g = items.groupBy("seller_id", "seller_city", "seller_state").agg(
        count_ids("order_id").alias("total_orders"),
        count_ids("customer_unique_id").alias("unique_customers"),
        F.sum("total_order_value").alias("_value"),
        F.count(F.lit(1)).alias("_items"),
        F.sum("review_score").alias("_rev"), F.count("review_score").alias("_rev_n"),
        count_true(F.col("is_late_delivery")).alias("late_deliveries"),
        F.sum("delivery_days_actual").alias("_days"), F.count("delivery_days_actual").alias("_days_n"),
        F.count_distinct("category_name_en").alias("categories_sold"))
    g = with_unpacked_ids(g, "seller_id").where(F.col("total_orders") >= min_orders)
    otd_ratio = F.lit(1) - ratio(F.col("late_deliveries"), F.col("total_orders"))
    g = g.select(
        "*",
        rnd(mean_of(F.col("_rev"), F.col("_rev_n")), 2).alias("avg_review_score"),
        otd_ratio.alias("_otd"))
    by_seller = F.col("seller_id").asc_nulls_last()
    g = with_ntile(g, [F.col("_value").asc_nulls_last(), by_seller], 5, "revenue_score")
    g = with_ntile(g, [F.col("avg_review_score").asc_nulls_last(), by_seller], 5, "review_score_rank")
    g = with_ntile(g, [F.col("_otd").asc_nulls_last(), by_seller], 5, "otd_score")
    w1, w2, w3 = (F.lit(w).cast("decimal(4,2)") for w in weights)
    composite = rnd(F.col("revenue_score") * w1 + F.col("review_score_rank") * w2 +
                    F.col("otd_score") * w3, 2)
    tier = None
    for threshold, name in SELLER_TIERS:
        cond = F.col("composite_score") >= threshold
        tier = F.when(cond, name) if tier is None else tier.when(cond, name)
    tier = tier.otherwise(LOWEST_TIER)
    scored = g.withColumn("composite_score", composite)
    return scored.select(
        "seller_id", "seller_city", "seller_state", "total_orders", "unique_customers",
        as_double(F.col("_value")).alias("total_revenue"),
        as_double(mean_of(F.col("_value"), F.col("_items"))).alias("avg_order_value"),
        as_double(F.col("avg_review_score")).alias("avg_review_score"),
        "late_deliveries",
        as_double(rnd(mean_of(F.col("_days"), F.col("_days_n")), 1)).alias("avg_delivery_days"),
        "categories_sold",
        as_double(rnd(F.col("_otd") * 100, 2)).alias("on_time_delivery_pct"),
        "revenue_score", "review_score_rank", "otd_score",
        as_double(F.col("composite_score")).alias("composite_score"),
        tier.alias("seller_tier"),
    ).orderBy(F.col("composite_score").desc(), "seller_id")


def payments_by_month(wh: Warehouse) -> DataFrame:
    """Every payment fact row (all order statuses) with its method name and the
    calendar year and month of its purchase date key (keys outside the calendar dropped)."""
    methods = wh.dim_payment_type
    return (wh.fact_payments
            .join(methods, "payment_type_key")
            .join(calendar_months(wh), "purchase_date_key"))


def payment_analysis(wh: Warehouse) -> DataFrame:
    """Volume, instalments, exact median and monthly share by payment method and month."""
    p = payments_by_month(wh)
    g = p.groupBy("payment_type", "year", "month").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("payment_value").alias("_total"),
        F.sum("payment_installments").alias("_inst"),
        F.max("payment_installments").alias("max_installments"),
        F.percentile(F.col("payment_value"), F.lit(0.5)).alias("_median"))
    # Method-by-month rows: a small table.
    month = Window.partitionBy("year", "month")
    return g.select(
        "payment_type", "year", "month", "transaction_count",
        as_double(F.col("_total")).alias("total_payment_value"),
        as_double(mean_of(F.col("_total"), F.col("transaction_count"))).alias("avg_payment_value"),
        as_double(mean_of(F.col("_inst"), F.col("transaction_count"))).alias("avg_installments"),
        F.col("max_installments").cast("int").alias("max_installments"),
        # A median of cents lies on a half cent; three places remove the float noise.
        F.round(F.col("_median"), 3).alias("median_payment_value"),
        as_double(rnd(pct(F.col("_total"), F.sum("_total").over(month)), 2)).alias("payment_share_pct"),
    ).orderBy("year", "month", F.col("total_payment_value").desc(), "payment_type")


# Relative rank error of the approximate median: 1 / this accuracy.
MEDIAN_ACCURACY = 10_000


def payment_median_approx(wh: Warehouse, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median payment by method and month, for data too large for exact medians.

    ``percentile_approx`` keeps a fixed-size sketch per group (merged across
    tasks) and returns a value of the group whose rank is within n / accuracy
    of the middle, however many payments a group holds.
    """
    p = payments_by_month(wh)
    g = p.groupBy("payment_type", "year", "month").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.percentile_approx("payment_value", 0.5, accuracy).alias("_median"))
    return g.select("payment_type", "year", "month", "transaction_count",
                    as_double(F.col("_median")).alias("approx_median_payment_value")) \
        .orderBy("year", "month", "payment_type")


def payment_reconciliation(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Items and freight of every order against its payments, to the cent.

    ``items`` and ``payments`` are staged rows, whose copies count once; ``orders`` holds
    one current row per order. An order that only one side knows is listed as well.
    """
    zero = F.lit(0).cast("decimal(22,2)")

    def once(rows: DataFrame, number: str, amount: Column, side: str) -> DataFrame:
        single = rows.where("order_id is not null").groupBy("order_id", number).agg(F.max(amount).alias("amount"))
        return single.select("order_id", F.lit(side).alias("side"), "amount")

    lines = once(items, "order_item_id", F.col("price") + F.col("freight_value"), "item").unionByName(
        once(payments, "payment_sequential", F.col("payment_value"), "payment"))

    def total(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("amount"))), zero).cast("decimal(22,2)")

    totals = lines.groupBy("order_id").agg(
        total("item").alias("items_total"), total("payment").alias("payments_total"),
        F.count_if(F.col("side") == "item").alias("items"), F.count_if(F.col("side") == "payment").alias("payments"))
    difference = (F.col("payments_total") - F.col("items_total")).cast("decimal(22,2)")
    result = F.when(F.col("items") == 0, "no items").when(F.col("payments") == 0, "no payment") \
        .when(F.col("difference") == 0, "balanced").when(F.col("difference") < 0, "underpaid").otherwise("overpaid")
    return totals.join(orders.select("order_id", "order_status"), "order_id", "left") \
        .withColumn("difference", difference).select(
            "order_id", "order_status", "items_total", "payments_total", "difference", result.alias("result"))
