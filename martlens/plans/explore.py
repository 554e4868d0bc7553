"""Exploratory sales analyses: overviews, period series, segment profiles,
geography and category rankings, delivery buckets and payment mixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import as_double, keep, count_true, count_ids, mean_of, pct, rnd
from .operations import payments_by_month
from .products import categorized_items
from .revenue import geo_performance
from .warehouse import Warehouse, calendar_months, delivered_items

PIVOT_YEARS = (2016, 2017, 2018)
MAX_MONETARY = 5000
TOP_GEOGRAPHIES = 15
TOP_CATEGORIES = 20
LATE_CUTS = (5, 10)
DELIVERY_EDGES = (5, 10, 20)
PARETO_PCT = 80
CARD_METHOD = "credit_card"
INSTALLMENT_BOUNDS = (1, 12)


def sales_overview(wh: Warehouse) -> DataFrame:
    """One row over delivered items: orders, customer records, value, means and late items."""
    d = delivered_items(wh)
    g = d.agg(
        count_ids("order_id").alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("total_order_value").alias("_value"), F.count(F.lit(1)).alias("_items"),
        F.sum("review_score").alias("_rev"), F.count("review_score").alias("_rev_n"),
        F.sum("delivery_days_actual").alias("_days"), F.count("delivery_days_actual").alias("_days_n"),
        count_true(F.col("is_late_delivery")).alias("late_deliveries"))
    return g.select(
        "total_orders", "total_customers",
        as_double(rnd(F.col("_value"), 2)).alias("gross_revenue"),
        as_double(rnd(mean_of(F.col("_value"), F.col("_items")), 2)).alias("avg_order_value"),
        as_double(rnd(mean_of(F.col("_rev"), F.col("_rev_n")), 2)).alias("avg_review_score"),
        as_double(rnd(mean_of(F.col("_days"), F.col("_days_n")), 1)).alias("avg_delivery_days"),
        "late_deliveries")


def overview_as_rows(overview: DataFrame) -> DataFrame:
    """The one-row sales overview turned into (metric, value) rows, one per measure."""
    values = [c for c in overview.columns]
    return overview.select([F.col(c).cast("double").alias(c) for c in values]) \
        .unpivot([], values, "metric", "value")


def _dated_delivered(wh: Warehouse) -> DataFrame:
    return delivered_items(wh).join(calendar_months(wh), "purchase_date_key")


def yearly_sales(wh: Warehouse) -> DataFrame:
    """Delivered orders, persons and value (whole units) per purchase year."""
    g = _dated_delivered(wh).groupBy("year").agg(
        count_ids("order_id").alias("orders"),
        count_ids("customer_unique_id").alias("customers"),
        F.sum("total_order_value").alias("_value"))
    return g.select("year", "orders", "customers",
                    as_double(rnd(F.col("_value"), 0)).alias("revenue")).orderBy("year")


def monthly_sales(wh: Warehouse) -> DataFrame:
    """Delivered orders, value (whole units) and mean review per purchase month."""
    g = _dated_delivered(wh).groupBy("year", "month").agg(
        count_ids("order_id").alias("orders"),
        F.sum("total_order_value").alias("_value"),
        F.sum("review_score").alias("_rev"), F.count("review_score").alias("_rev_n"))
    return g.select(
        F.make_date("year", "month", F.lit(1)).alias("month_date"), "year", "month", "orders",
        as_double(rnd(F.col("_value"), 0)).alias("revenue"),
        as_double(rnd(mean_of(F.col("_rev"), F.col("_rev_n")), 2)).alias("avg_review"),
    ).orderBy("year", "month")


def quarterly_sales(wh: Warehouse) -> DataFrame:
    """Delivered value (whole units) and orders per purchase year and quarter."""
    g = _dated_delivered(wh).groupBy("year", "quarter").agg(
        F.sum("total_order_value").alias("_value"),
        count_ids("order_id").alias("orders"))
    return g.select("year", "quarter", as_double(rnd(F.col("_value"), 0)).alias("revenue"),
                    "orders").orderBy("year", "quarter")


def quarter_year_pivot(quarterly: DataFrame, years: Sequence[int] = PIVOT_YEARS) -> DataFrame:
    """Quarterly revenue with quarters as rows and the given years as columns (NULL gaps)."""
    wanted = quarterly.where(F.col("year").isin(*years))
    pivoted = wanted.groupBy("quarter").pivot("year", list(years)).agg(F.first("revenue"))
    return pivoted.select(
        "quarter", *[F.col(str(y)).cast("double").alias(str(y)) for y in years]).orderBy("quarter")


def segment_profile(segments: DataFrame) -> DataFrame:
    """Size and mean spend, recency and frequency of each segment within its group."""
    g = segments.groupBy("segment_group", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("_m"), F.count("monetary").alias("_m_n"),
        F.sum("recency_days").alias("_r"), F.count("recency_days").alias("_r_n"),
        F.sum("frequency").alias("_f"), F.count("frequency").alias("_f_n"))
    return g.select(
        "segment_group", "customer_segment", "customers",
        as_double(rnd(mean_of(F.col("_m"), F.col("_m_n")), 2)).alias("avg_monetary"),
        as_double(rnd(mean_of(F.col("_r"), F.col("_r_n")), 0)).alias("avg_recency_days"),
        as_double(rnd(mean_of(F.col("_f"), F.col("_f_n")), 1)).alias("avg_frequency"),
    ).orderBy(F.col("avg_monetary").desc(), "segment_group", "customer_segment")


def segment_group_summary(segments: DataFrame) -> DataFrame:
    """Customers, their share, total and mean spend per segment group."""
    g = segments.groupBy("segment_group").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("_m"), F.count("monetary").alias("_m_n"))
    # One row per segment group (four at most).
    everything = Window.partitionBy()
    return g.select(
        "segment_group", "customers",
        as_double(rnd(pct(F.col("customers"), F.sum("customers").over(everything)), 1)).alias("customer_share_pct"),
        as_double(rnd(F.col("_m"), 0)).alias("total_revenue"),
        as_double(rnd(mean_of(F.col("_m"), F.col("_m_n")), 2)).alias("avg_clv"),
    ).orderBy("segment_group")


def rfm_points(segments: DataFrame, max_monetary: float | None = MAX_MONETARY) -> DataFrame:
    """Recency, frequency, spend and group of each customer with spend strictly under
    the cap (every customer when the cap is None, as the dashboard's scatter shows)."""
    rows = segments if max_monetary is None else segments.where(F.col("monetary") < F.lit(max_monetary))
    return rows.select(
        "customer_unique_id", "customer_city", "customer_state", "recency_days", "frequency",
        F.col("monetary").cast("double").alias("monetary"), "segment_group", "rfm_score")


def top_geographies(geo: DataFrame, n: int = TOP_GEOGRAPHIES) -> DataFrame:
    """The ``n`` geography rows with the highest delivered revenue, ranked."""
    order = [F.col("total_revenue").desc(), F.col("state").asc_nulls_last(),
             F.col("avg_latitude").asc_nulls_last(), F.col("avg_longitude").asc_nulls_last()]
    top = geo.orderBy(*order).limit(n)
    # At most n rows remain.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "state", "avg_latitude", "avg_longitude", "total_orders",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("avg_delivery_days").cast("double").alias("avg_delivery_days"),
        F.col("late_delivery_pct").cast("double").alias("late_delivery_pct"),
        F.col("avg_review_score").cast("double").alias("avg_review_score"))


def late_rate_bands(geo: DataFrame, cuts: tuple[float, float] = LATE_CUTS) -> DataFrame:
    """Band each geography row's late percentage: above the high cut, above the low cut, or low."""
    low, high = cuts
    late = F.col("late_delivery_pct")
    band = F.when(late > high, "high").when(late > low, "medium").otherwise("low")
    return geo.select("state", "avg_latitude", "avg_longitude",
                      late.cast("double").alias("late_delivery_pct"), band.alias("late_band"))


def delivery_speed_reviews(wh: Warehouse, edges: tuple[int, int, int] = DELIVERY_EDGES) -> DataFrame:
    """Mean review and item count per delivery-time bucket (upper edges inclusive)."""
    e1, e2, e3 = edges
    days = F.col("delivery_days_actual")
    bucket = (F.when(days <= e1, f"0-{e1} days").when(days <= e2, f"{e1 + 1}-{e2} days")
              .when(days <= e3, f"{e2 + 1}-{e3} days").otherwise(f"{e3}+ days"))
    d = delivered_items(wh).where(days.isNotNull())
    g = d.groupBy(bucket.alias("delivery_bucket")).agg(
        F.sum("review_score").alias("_rev"), F.count("review_score").alias("_rev_n"),
        F.count(F.lit(1)).alias("orders"), F.min(days).alias("_min_days"))
    # At most four bucket rows.
    return g.select(
        "delivery_bucket",
        as_double(rnd(mean_of(F.col("_rev"), F.col("_rev_n")), 2)).alias("avg_review"),
        "orders",
        F.row_number().over(Window.orderBy("_min_days")).cast("int").alias("bucket_order"),
    ).orderBy("bucket_order")


def top_categories(wh: Warehouse, n: int = TOP_CATEGORIES) -> DataFrame:
    """The ``n`` categories with the highest delivered item revenue (whole units)."""
    g = categorized_items(wh).groupBy("category").agg(
        count_ids("order_id").alias("orders"),
        F.sum("price").alias("_rev"), F.count("price").alias("_n"),
        F.sum("review_score").alias("_r"), F.count("review_score").alias("_r_n"))
    g = g.select(
        "category", "orders", rnd(F.col("_rev"), 0).alias("revenue"),
        rnd(mean_of(F.col("_rev"), F.col("_n")), 2).alias("avg_price"),
        rnd(mean_of(F.col("_r"), F.col("_r_n")), 2).alias("avg_review"))
    order = [F.col("revenue").desc(), F.col("category").asc()]
    top = g.orderBy(*order).limit(n)
    # At most n rows remain.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "category", "orders",
        as_double(F.col("revenue")).alias("revenue"), as_double(F.col("avg_price")).alias("avg_price"),
        as_double(F.col("avg_review")).alias("avg_review"))


def pareto_curve(wh: Warehouse, exact: bool = False) -> DataFrame:
    """Row-by-row cumulative revenue share against rank share over categories."""
    out = keep if exact else as_double
    g = categorized_items(wh).groupBy("category").agg(rnd(F.sum("price"), 0).alias("revenue"))
    # Per-category rows: a bounded set.
    order = Window.orderBy(F.col("revenue").desc(), F.col("category").asc())
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    s = g.select("category", "revenue",
                 F.row_number().over(order).alias("rank"),
                 F.sum("revenue").over(running).alias("_cum"),
                 F.sum("revenue").over(everything).alias("_total"),
                 F.count(F.lit(1)).over(everything).alias("_n"))
    return s.select(
        "category", out(F.col("revenue")).alias("revenue"), F.col("rank").cast("int").alias("rank"),
        out(pct(F.col("_cum"), F.col("_total"))).alias("cumulative_pct"),
        out(pct(F.col("rank"), F.col("_n"))).alias("rank_pct"),
    ).orderBy("rank")


def pareto_cutoff(curve: DataFrame, cut_pct: float = PARETO_PCT) -> DataFrame:
    """How many categories, and what share of them, lie within the first ``cut_pct``% of revenue."""
    g = curve.agg(count_true(F.col("cumulative_pct") <= cut_pct).alias("categories_in_cut"),
                  F.count(F.lit(1)).alias("total_categories"))
    return g.select(
        "categories_in_cut", "total_categories",
        as_double(F.coalesce(rnd(pct(F.col("categories_in_cut"), F.col("total_categories")), 1),
                             F.lit(0))).alias("share_pct"))


def payment_mix(wh: Warehouse) -> DataFrame:
    """Orders, value (whole units), value share, mean payment and instalments by method, all statuses."""
    p = wh.fact_payments.join(wh.dim_payment_type, "payment_type_key")
    g = p.groupBy("payment_type").agg(
        count_ids("order_id").alias("transactions"),
        rnd(F.sum("payment_value"), 0).alias("total_value"),
        F.sum("payment_value").alias("_v"), F.count("payment_value").alias("_v_n"),
        F.sum("payment_installments").alias("_i"), F.count("payment_installments").alias("_i_n"))
    # One row per payment method.
    everything = Window.partitionBy()
    return g.select(
        "payment_type", "transactions",
        as_double(F.col("total_value")).alias("total_value"),
        as_double(rnd(pct(F.col("total_value"), F.sum("total_value").over(everything)), 1)).alias("value_share_pct"),
        as_double(rnd(mean_of(F.col("_v"), F.col("_v_n")), 2)).alias("avg_value"),
        as_double(rnd(mean_of(F.col("_i"), F.col("_i_n")), 1)).alias("avg_installments"),
    ).orderBy(F.col("total_value").desc(), "payment_type")


def installment_distribution(wh: Warehouse, method: str = CARD_METHOD,
                             bounds: tuple[int, int] = INSTALLMENT_BOUNDS) -> DataFrame:
    """Count and mean value of one method's payments by instalment count within bounds."""
    p = wh.fact_payments.join(wh.dim_payment_type, "payment_type_key") \
        .where((F.col("payment_type") == method) &
               F.col("payment_installments").between(bounds[0], bounds[1]))
    g = p.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("payment_value").alias("_v"), F.count("payment_value").alias("_v_n"))
    return g.select("payment_installments", "transactions",
                    as_double(rnd(mean_of(F.col("_v"), F.col("_v_n")), 2)).alias("avg_value")
                    ).orderBy("payment_installments")


def headline_kpis(wh: Warehouse) -> DataFrame:
    """Delivered value in millions, orders, mean review and on-time rate."""
    g = delivered_items(wh).agg(
        F.sum("total_order_value").alias("_v"),
        count_ids("order_id").alias("total_orders"),
        F.sum("review_score").alias("_r"), F.count("review_score").alias("_r_n"),
        count_true(F.col("is_late_delivery")).alias("_late"),
        F.count("delivered_timestamp").alias("_arrived"))
    return g.select(
        as_double(rnd(F.try_divide(F.col("_v").cast("decimal(24,4)"), F.lit(1_000_000).cast("decimal(22,2)")), 2)).alias("revenue_m"),
        "total_orders",
        as_double(rnd(mean_of(F.col("_r"), F.col("_r_n")), 2)).alias("avg_review"),
        as_double(rnd(F.lit(100) - pct(F.col("_late"), F.col("_arrived")), 2)).alias("otd_rate"))


__all__ = [
    "sales_overview", "yearly_sales", "monthly_sales", "quarterly_sales", "quarter_year_pivot",
    "segment_profile", "segment_group_summary", "rfm_points", "top_geographies", "late_rate_bands",
    "delivery_speed_reviews", "top_categories", "pareto_curve", "pareto_cutoff", "payment_mix",
    "installment_distribution", "headline_kpis", "geo_performance", "payments_by_month",
]
