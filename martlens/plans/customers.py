"""Customer analyses: RFM segmentation, segment actions, cohort retention, lifetime value.

Per-customer aggregates are computed in two levels (first per customer and
order, then per customer) so that a person with very many orders is reduced
map-side instead of landing whole in one task. Quintiles over all customers
use the distributed tile operator rather than an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import keep, NUM_TYPE, as_double, mean_of, pct, ratio, rnd, unpacked_id, whole_days, with_packed_ids, \
    with_unpacked_ids
from ..operators.ranking import with_ntile
from .warehouse import Warehouse, delivered_items

RFM_GRAIN = ["customer_unique_id", "customer_city", "customer_state"]
LTV_GRAIN = ["customer_unique_id", "customer_state"]
AS_OF = "2018-10-01 00:00:00"

# Segment rules, first match wins: (segment, minimum r, maximum r, minimum f,
# minimum m). Scores not matched by any rule fall through to "Hibernating".
SEGMENT_RULES = [
    ("Champions", 4, 5, 4, 4),
    ("Loyal Customers", 4, 5, 3, 1),
    ("New Customers", 4, 5, 1, 1),
    ("Potential Loyalists", 3, 3, 3, 1),
    ("Promising", 3, 3, 1, 1),
    ("At Risk", 2, 2, 3, 1),
    ("About to Sleep", 2, 2, 1, 1),
    ("Cannot Lose Them", 1, 1, 3, 1),
]
FALLBACK_SEGMENT = "Hibernating"

# Segment -> (segment group, recommended marketing action).
SEGMENT_ACTIONS = {
    "Champions": ("High Value", "Reward & Retain"),
    "Loyal Customers": ("High Value", "Reward & Retain"),
    "New Customers": ("Growth", "Onboarding Campaign"),
    "Potential Loyalists": ("Growth", "Upsell & Cross-sell"),
    "Promising": ("Growth", "General Marketing"),
    "At Risk": ("At Risk", "Win-back Campaign"),
    "About to Sleep": ("At Risk", "Win-back Campaign"),
    "Cannot Lose Them": ("At Risk", "Urgent Retention"),
    "Hibernating": ("Low Priority", "Re-engagement Email"),
}


def _tiebreak(cols: list[str]) -> list[Column]:
    """Ascending order of ``cols``, in which persons have packed ids."""
    return [(unpacked_id(F.col(c)) if c == "customer_unique_id" else F.col(c)).asc_nulls_last() for c in cols]


def customer_orders(items: DataFrame, grain: list[str], categories: bool = False) -> DataFrame:
    """Per customer grain: distinct orders, value sum, item count, first and last purchase;
    with ``categories`` also the number of distinct non-null English categories bought.

    Aggregated per (grain, order) and per (grain, category) first, so the per-customer step
    sees one row for each however many items there are. It takes both kinds of rows at once,
    which needs no join of customers with themselves.
    """
    per_order = items.groupBy(*grain, "order_id").agg(
        F.sum("total_order_value").alias("_value"),
        F.count(F.lit(1)).alias("_items"),
        F.min("purchase_timestamp").alias("_first"),
        F.max("purchase_timestamp").alias("_last"))
    counted = []
    if categories:
        bought = items.where(F.col("category_name_en").isNotNull()).select(*grain, "category_name_en").distinct()
        per_order = per_order.unionByName(bought, allowMissingColumns=True)
        counted = [F.count("category_name_en").alias("distinct_categories")]
    return per_order.groupBy(*grain).agg(
        F.count("_items").alias("orders"),
        F.sum("_value").alias("value_sum"),
        F.sum("_items").alias("items"),
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        *counted)


def segment_of(r: Column, f: Column, m: Column) -> Column:
    expr = None
    for name, r_lo, r_hi, f_lo, m_lo in SEGMENT_RULES:
        cond = (r >= r_lo) & (r <= r_hi) & (f >= f_lo) & (m >= m_lo)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(FALLBACK_SEGMENT))


def rfm_scores(wh: Warehouse, as_of: str = AS_OF) -> DataFrame:
    """Per customer (person, city, state): the RFM measures in exact decimals and the
    three quintile scores. Computed once per warehouse build and reused."""
    return wh.derived(f"rfm_scores:{as_of}", lambda: _rfm_scores(wh, as_of))


def _rfm_scores(wh: Warehouse, as_of: str) -> DataFrame:
    items = with_packed_ids(delivered_items(wh), "customer_unique_id", "order_id")
    base = customer_orders(items, RFM_GRAIN, categories=True).select(
        *RFM_GRAIN,
        F.col("last_purchase").alias("last_purchase_date"),
        F.col("orders").alias("frequency"),
        F.col("value_sum").alias("monetary"),
        "items", "distinct_categories")
    recency_days = whole_days(F.col("last_purchase_date"), F.lit(as_of).cast("timestamp_ntz"))
    ties = _tiebreak(RFM_GRAIN)
    scored = with_ntile(base, [recency_days.desc_nulls_first()] + ties, 5, "r_score")
    scored = with_ntile(scored, [F.col("frequency").asc_nulls_last()] + ties, 5, "f_score")
    scored = with_ntile(scored, [F.col("monetary").asc_nulls_last()] + ties, 5, "m_score")
    return with_unpacked_ids(scored, "customer_unique_id").select(
        *RFM_GRAIN, "last_purchase_date", "frequency", "monetary",
        mean_of(F.col("monetary"), F.col("items")).alias("avg_order_value"),
        "distinct_categories", recency_days.alias("recency_days"), "r_score", "f_score", "m_score")


def rfm_segmentation(wh: Warehouse, as_of: str = AS_OF, exact: bool = False) -> DataFrame:
    """Recency, frequency and spend quintiles and one of nine segments per customer
    (person, city, state) over delivered items."""
    out = keep if exact else as_double
    scored = rfm_scores(wh, as_of)
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        *RFM_GRAIN, "last_purchase_date", "frequency",
        out(F.col("monetary")).alias("monetary"),
        out(F.col("avg_order_value")).alias("avg_order_value"),
        "distinct_categories", "recency_days", "r_score", "f_score", "m_score",
        (r * 100 + f * 10 + m).cast("int").alias("rfm_score"),
        segment_of(r, f, m).alias("customer_segment"))


def _mapping(col: Column, index: int) -> Column:
    expr = None
    for segment, values in SEGMENT_ACTIONS.items():
        cond = col == segment
        expr = F.when(cond, F.lit(values[index])) if expr is None else expr.when(cond, F.lit(values[index]))
    return expr


def customer_segments(rfm: DataFrame) -> DataFrame:
    """RFM rows with a segment group and a recommended marketing action."""
    seg = F.col("customer_segment")
    return rfm.select(
        *RFM_GRAIN, "recency_days", "frequency", "monetary", "avg_order_value",
        "distinct_categories", "r_score", "f_score", "m_score", "rfm_score", "customer_segment",
        F.coalesce(_mapping(seg, 0), F.lit("Low Priority")).alias("segment_group"),
        F.coalesce(_mapping(seg, 1), F.lit("General Marketing")).alias("recommended_action"))


def retention(items: DataFrame, who: str, active_col: str) -> DataFrame:
    """Share of each monthly cohort (by first sale of ``who``) active N calendar months later."""
    active = items.where(F.col("purchase_timestamp").isNotNull()).select(
        who, F.trunc("purchase_timestamp", "month").alias("activity_month")).distinct()
    first = active.groupBy(who).agg(F.min("activity_month").alias("cohort_month"))
    months = active.join(first, who).select(
        "cohort_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("month_number"))
    counts = months.groupBy("cohort_month", "month_number").agg(F.count(F.lit(1)).alias(active_col))
    # One row per cohort and month offset: a small table.
    cohort = Window.partitionBy("cohort_month")
    sized = counts.withColumn(
        "cohort_size", F.max(F.when(F.col("month_number") == 0, F.col(active_col))).over(cohort))
    return sized.select(
        "cohort_month", "month_number", active_col, "cohort_size",
        as_double(rnd(pct(F.col(active_col), F.col("cohort_size")), 2)).alias("retention_rate_pct"),
    ).orderBy("cohort_month", "month_number")


def cohort_retention(wh: Warehouse) -> DataFrame:
    """Share of each first-purchase month cohort of persons active N calendar months later."""
    return retention(delivered_items(wh), "customer_unique_id", "active_customers")


def seller_cohort_retention(wh: Warehouse) -> DataFrame:
    """Share of each first-sale month cohort of sellers that sells again N calendar months later."""
    return retention(delivered_items(wh), "seller_id", "active_sellers")


def customer_ltv(wh: Warehouse, years: int = 2) -> DataFrame:
    """Lifetime value of each customer, computed once per warehouse build and reused."""
    return wh.derived(f"customer_ltv:{years}", lambda: _customer_ltv(wh, years))


def _customer_ltv(wh: Warehouse, years: int) -> DataFrame:
    """Annualised order frequency, projected lifetime value over ``years`` years and
    a revenue quintile per (person, state) over delivered items.

    With no time between first and last purchase, or none known, frequency is the number
    of orders and the value that of one mean item.
    """
    base = customer_orders(with_packed_ids(delivered_items(wh), "customer_unique_id", "order_id"), LTV_GRAIN)
    life = whole_days(F.col("first_purchase"), F.col("last_purchase"))
    base = base.withColumn("customer_lifespan_days", life)
    L = F.col("customer_lifespan_days")
    orders, value, items = F.col("orders"), F.col("value_sum"), F.col("items")
    # One exact division each: orders x 365.25 / L, and value/items x orders x 365.25 / L x years.
    freq = ratio(orders * F.lit(365.25).cast("decimal(6,2)"), L)
    clv_num = value.cast(NUM_TYPE) * orders * F.lit(365.25).cast("decimal(6,2)") * years
    clv = F.try_divide(clv_num.cast("decimal(30,6)"), (items * L).cast("decimal(22,0)"))
    avg = mean_of(value, items)
    out = base.select(
        *LTV_GRAIN,
        F.col("orders").alias("total_orders"),
        F.col("value_sum").alias("total_revenue"),
        avg.alias("avg_order_value"),
        "first_purchase", "last_purchase", "customer_lifespan_days",
        F.when(L > 0, rnd(freq, 2)).otherwise(orders.cast("decimal(20,0)"))
         .alias("purchase_frequency_annual"),
        F.when(L > 0, rnd(clv, 2)).otherwise(rnd(avg, 2)).alias("estimated_clv_2yr"))
    tiered = with_ntile(out, [F.col("total_revenue").asc_nulls_last()] + _tiebreak(LTV_GRAIN),
                        5, "clv_tier")
    return with_unpacked_ids(tiered, "customer_unique_id").select(
        *LTV_GRAIN, "total_orders",
        as_double(F.col("total_revenue")).alias("total_revenue"),
        as_double(F.col("avg_order_value")).alias("avg_order_value"),
        "first_purchase", "last_purchase", "customer_lifespan_days",
        as_double(F.col("purchase_frequency_annual")).alias("purchase_frequency_annual"),
        as_double(F.col("estimated_clv_2yr")).alias("estimated_clv_2yr"),
        "clv_tier")
