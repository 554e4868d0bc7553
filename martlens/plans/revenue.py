"""Monthly revenue series and the executive, trend and geography reporting views.

All of them start from delivered sales items. The monthly views share one
monthly aggregate; windows over the result (previous month, same month last
year, year-to-date) run over a few dozen month rows, never over items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import keep, as_double, count_true, count_ids, mean_of, pct, rnd
from ..session import scratch_path
from ..sources.sinks import write_table
from .warehouse import Warehouse, calendar_months, delivered_items


def monthly_facts(wh: Warehouse, items: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per purchase year and month of delivered items whose date key is in the calendar:
    distinct orders and persons, money sums, item counts and the review, late and
    arrival tallies every monthly view derives from (all exact).

    ``items`` replaces the delivered items, e.g. with a slice of them, and ``by`` names
    columns of theirs to group by as well. Without either, the months are computed once
    per warehouse build and reused."""
    if items is None and not by:
        return _once(wh, "monthly_facts", lambda: _monthly_facts(wh, delivered_items(wh), ()))
    return _monthly_facts(wh, delivered_items(wh) if items is None else items, by)


def _once(wh: Warehouse, name: str, build) -> DataFrame:
    """A small summary of a written build, itself written when first needed."""
    if wh.path is None:
        return build()
    return wh.derived(name, lambda: write_table(build(), scratch_path(wh.fact_orders.sparkSession, name)))


def _monthly_facts(wh: Warehouse, items: DataFrame, by: Sequence[str]) -> DataFrame:
    items = items.join(calendar_months(wh), "purchase_date_key")
    return items.groupBy(*by, "year", "quarter", "month", "month_name").agg(
        count_ids("order_id").alias("orders"),
        count_ids("customer_unique_id").alias("people"),
        F.sum("price").alias("price_sum"),
        F.sum("shipping_cost").alias("shipping_sum"),
        F.sum("total_order_value").alias("value_sum"),
        F.count(F.lit(1)).alias("items"),
        F.sum("review_score").alias("review_sum"),
        F.count("review_score").alias("review_n"),
        count_true(F.col("is_late_delivery")).alias("late"),
        F.count("delivered_timestamp").alias("arrived"),
    )


def _month_order() -> Window:
    # Months of the series: a few dozen rows, so one ordered window is cheap.
    return Window.orderBy("year", "month")


def _months_back(df: DataFrame, value: str, months: int, calendar_aligned: bool):
    """The value ``months`` rows back in month order, or, when ``calendar_aligned``,
    the value of the calendar month that many months earlier (NULL if it has no row)."""
    if not calendar_aligned:
        return F.lag(value, months).over(_month_order())
    idx = F.col("year") * 12 + F.col("month") - 1
    # A RANGE frame over the month index reaches exactly one calendar month.
    frame = Window.orderBy(idx).rangeBetween(-months, -months)
    return F.first(value).over(frame)


def executive_summary(wh: Warehouse, exact: bool = False, items: DataFrame | None = None,
                      by: Sequence[str] = ()) -> DataFrame:
    """Ten monthly business KPIs over delivered items (or the given ``items``, per ``by`` group)."""
    out = keep if exact else as_double
    m = monthly_facts(wh, items, by)
    return m.select(
        *by, "year", "quarter", "month", "month_name",
        F.col("orders").alias("total_orders"),
        F.col("people").alias("unique_customers"),
        out(F.col("price_sum")).alias("gross_revenue"),
        out(F.col("shipping_sum")).alias("total_shipping_cost"),
        out(F.col("value_sum")).alias("net_revenue"),
        out(rnd(mean_of(F.col("value_sum"), F.col("items")), 2)).alias("avg_order_value"),
        out(rnd(mean_of(F.col("review_sum"), F.col("review_n")), 2)).alias("avg_satisfaction_score"),
        F.col("late").alias("late_deliveries"),
        out(rnd(F.lit(100) - pct(F.col("late"), F.col("arrived")), 2)).alias("on_time_delivery_rate"),
        out(rnd(pct(F.col("shipping_sum"), F.col("value_sum")), 2)).alias("shipping_cost_ratio"),
    ).orderBy(*by, "year", "month")


def _growth(cur, base):
    """100 x (cur - base) / base, r2; NULL when the base is NULL or 0."""
    return rnd(pct(cur - base, base), 2)


def revenue_trends(wh: Warehouse, exact: bool = False, calendar_aligned: bool = False) -> DataFrame:
    """Monthly delivered revenue with MoM and YoY growth and a YTD running total.

    Previous-month and same-month-last-year values are taken one and twelve
    rows back, so a month without sales shifts them; ``calendar_aligned=True``
    takes the calendar months instead."""
    out = keep if exact else as_double
    m = monthly_facts(wh)
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    v = F.col("value_sum")
    base = m.select(
        "year", "quarter", "month", "month_name",
        F.col("orders").alias("total_orders"),
        F.col("people").alias("unique_customers"),
        F.col("price_sum").alias("gross_revenue"),
        F.col("shipping_sum").alias("total_shipping_cost"),
        v.alias("total_revenue"),
        rnd(mean_of(v, F.col("items")), 2).alias("avg_order_value"),
        rnd(mean_of(F.col("review_sum"), F.col("review_n")), 2).alias("avg_review_score"),
        _months_back(m, "value_sum", 1, calendar_aligned).alias("prev_month_revenue"),
        _months_back(m, "value_sum", 12, calendar_aligned).alias("same_month_prev_year_revenue"),
        F.sum(v).over(ytd).alias("ytd_revenue"),
    )
    return base.select(
        "year", "quarter", "month", "month_name", "total_orders", "unique_customers",
        out(F.col("gross_revenue")).alias("gross_revenue"),
        out(F.col("total_shipping_cost")).alias("total_shipping_cost"),
        out(F.col("total_revenue")).alias("total_revenue"),
        out(F.col("avg_order_value")).alias("avg_order_value"),
        out(F.col("avg_review_score")).alias("avg_review_score"),
        out(F.col("prev_month_revenue")).alias("prev_month_revenue"),
        out(_growth(F.col("total_revenue"), F.col("prev_month_revenue"))).alias("mom_growth_pct"),
        out(F.col("same_month_prev_year_revenue")).alias("same_month_prev_year_revenue"),
        out(_growth(F.col("total_revenue"), F.col("same_month_prev_year_revenue"))).alias("yoy_growth_pct"),
        out(F.col("ytd_revenue")).alias("ytd_revenue"),
    ).orderBy("year", "month")


def monthly_trends(wh: Warehouse, exact: bool = False) -> DataFrame:
    """Monthly delivered series with previous-row and year-to-date columns on item price."""
    out = keep if exact else as_double
    m = monthly_facts(wh)
    w = _month_order()
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return m.select(
        "year", "month", "month_name", "quarter",
        F.make_date("year", "month", F.lit(1)).alias("month_date"),
        "orders",
        F.col("people").alias("customers"),
        out(F.col("price_sum")).alias("revenue"),
        out(F.col("shipping_sum")).alias("shipping"),
        out(F.col("value_sum")).alias("total_value"),
        out(rnd(mean_of(F.col("review_sum"), F.col("review_n")), 2)).alias("avg_review"),
        F.col("late").alias("late_count"),
        F.col("arrived").alias("delivered_count"),
        out(rnd(F.lit(100) - pct(F.col("late"), F.col("arrived")), 2)).alias("otd_rate"),
        out(F.lag("price_sum", 1).over(w)).alias("prev_month_revenue"),
        F.lag("orders", 1).over(w).alias("prev_month_orders"),
        out(F.sum("price_sum").over(ytd)).alias("ytd_revenue"),
        F.sum("orders").over(ytd).cast("bigint").alias("ytd_orders"),
    ).orderBy("year", "month")


def geo_performance(wh: Warehouse, exact: bool = False) -> DataFrame:
    """Delivered sales and delivery figures by customer state and the coordinates of
    the customer's zip (zips without a geography row form one NULL-coordinate row per state)."""
    out = keep if exact else as_double
    g = _once(wh, "geo_facts", lambda: _geo_facts(wh))
    return g.select(
        "state", "avg_latitude", "avg_longitude", "total_orders", "unique_customers",
        out(F.col("_value")).alias("total_revenue"),
        out(rnd(mean_of(F.col("_value"), F.col("_items")), 2)).alias("avg_order_value"),
        out(rnd(mean_of(F.col("_days"), F.col("_days_n")), 1)).alias("avg_delivery_days"),
        out(rnd(pct(F.col("_late"), F.col("_arrived")), 2)).alias("late_delivery_pct"),
        out(rnd(mean_of(F.col("_rev"), F.col("_rev_n")), 2)).alias("avg_review_score"),
        out(rnd(mean_of(F.col("_ship"), F.col("_items")), 2)).alias("avg_shipping_cost"),
    ).orderBy(F.col("total_revenue").desc(), "state", "avg_latitude", "avg_longitude")


def _geo_facts(wh: Warehouse) -> DataFrame:
    """Per customer state and coordinates: the distinct counts, sums and tallies of delivered items."""
    # The zip universe is bounded (it does not grow with order volume); the
    # broadcast is still decided on the measured size.
    geo = wh.dim_geography.select(
        F.col("zip_code_prefix").alias("customer_zip_code"), "latitude", "longitude")
    items = delivered_items(wh).join(geo, "customer_zip_code", "left")
    return items.groupBy(F.col("customer_state").alias("state"),
                         F.col("latitude").alias("avg_latitude"),
                         F.col("longitude").alias("avg_longitude")).agg(
        count_ids("order_id").alias("total_orders"),
        count_ids("customer_unique_id").alias("unique_customers"),
        F.sum("total_order_value").alias("_value"),
        F.count(F.lit(1)).alias("_items"),
        F.sum("delivery_days_actual").alias("_days"),
        F.count("delivery_days_actual").alias("_days_n"),
        count_true(F.col("is_late_delivery")).alias("_late"),
        F.count("delivered_timestamp").alias("_arrived"),
        F.sum("review_score").alias("_rev"),
        F.count("review_score").alias("_rev_n"),
        F.sum("shipping_cost").alias("_ship"),
    )




# Relative standard deviation of the approximate distinct count.
PEOPLE_RSD = 0.01


def monthly_people_approx(wh: Warehouse, rsd: float = PEOPLE_RSD) -> DataFrame:
    """Approximate distinct buying persons per purchase year and month of delivered items.

    HyperLogLog sketches of fixed size per month replace the exact distinct
    count, so the cost does not grow with the number of persons per month.
    """
    items = delivered_items(wh)
    ts = F.col("purchase_timestamp")
    g = items.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("_people"))
    return g.select("year", "month", F.col("_people").cast("double").alias("approx_people")) \
        .orderBy("year", "month")
