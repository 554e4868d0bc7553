"""Dashboard measures and the datasets behind the dashboard visuals.

Measures follow the dashboard's own definitions: several of them sum monthly
distinct counts or running totals and average already-rounded monthly
averages; those definitions are kept as they are. They are evaluated over the
exact (decimal) reporting views and turned into doubles at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import as_double, count_true, mean_of, pct, ratio
from .customers import RFM_GRAIN
from .warehouse import Warehouse, delivered_items

TOP_STATES = 10
SEGMENT_GROUPS = ("High Value", "At Risk", "Growth", "Low Priority")


Filters = dict[str, Sequence] | None


def apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    """Keep rows whose columns take one of the selected values, as a slicer does.

    A filter on a column the rows do not have is rejected rather than ignored,
    so a selection can never silently leave a visual unfiltered.
    """
    for col, values in (filters or {}).items():
        if col not in df.columns:
            raise ValueError(f"cannot filter on {col!r}: rows have {df.columns}")
        df = df.where(F.col(col).isin(*list(values)))
    return df


def _plain_mean(c: str) -> Column:
    """Mean of a column's values, NULLs skipped, exact over decimals."""
    return mean_of(F.sum(c), F.count(c))


def executive_measures(summary: DataFrame, by: Sequence[str] = (), filters: Filters = None) -> DataFrame:
    """The six executive measures over executive-summary rows (optionally per ``by``).

    Total Revenue, Total Orders and Unique Customers sum the monthly values;
    Avg Review Score and OTD Rate Overall are plain means of the monthly
    values; Avg Order Value is revenue over orders, 0 when there are none.
    """
    g = apply_filters(summary, filters).groupBy(*by).agg(
        F.sum("net_revenue").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("unique_customers").alias("unique_customers"),
        _plain_mean("avg_satisfaction_score").alias("avg_review_score"),
        _plain_mean("on_time_delivery_rate").alias("otd_rate_overall"))
    return g.select(
        *by,
        as_double(F.col("total_revenue")).alias("total_revenue"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        as_double(F.col("avg_review_score")).alias("avg_review_score"),
        as_double(F.col("otd_rate_overall")).alias("otd_rate_overall"),
        as_double(F.coalesce(ratio(F.col("total_revenue"), F.col("total_orders")), F.lit(0)))
        .alias("avg_order_value"))


def sliced_measures(summary: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """The executive measures evaluated per selected year, as the year slicer does.

    With ``years`` given, only those years are evaluated; otherwise every year present.
    """
    rows = summary if years is None else summary.where(F.col("year").isin(*years))
    return executive_measures(rows, by=["year"]).orderBy("year")


def segment_items(wh: Warehouse, segments: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Delivered items of the customers whose segment group is among ``groups``.

    A left-semi join against the selected customers (matched on person, city
    and state, NULLs matching NULLs) keeps the items without duplicating them.
    """
    chosen = segments.where(F.col("segment_group").isin(*groups)).select(*RFM_GRAIN)
    items = delivered_items(wh)
    cond = [items[k].eqNullSafe(chosen[k]) for k in RFM_GRAIN]
    return items.join(chosen, cond, "left_semi")


def sliced_measures_by_segment(wh: Warehouse, segments: DataFrame, groups: Sequence[str],
                               years: Sequence[int] | None = None) -> DataFrame:
    """The executive measures per year for the customers of the selected segment groups."""
    from .revenue import executive_summary
    summary = executive_summary(wh, exact=True, items=segment_items(wh, segments, groups))
    return sliced_measures(summary, years)


def measures_by_segment_group(wh: Warehouse, segments: DataFrame) -> DataFrame:
    """The executive measures per segment group and year (one slice per group present)."""
    from .revenue import executive_summary
    items = _with_segment(delivered_items(wh), segments, "segment_group", "inner")
    summary = executive_summary(wh, exact=True, items=items, by=["segment_group"])
    return executive_measures(summary, by=["segment_group", "year"]).orderBy("segment_group", "year")


def _with_segment(items: DataFrame, segments: DataFrame, column: str, how: str) -> DataFrame:
    """Items with a column of their customer's segment (NULLs in the customer's grain match)."""
    seg = segments.select(*RFM_GRAIN, column)
    return items.join(seg, [items[k].eqNullSafe(seg[k]) for k in RFM_GRAIN], how).select(items["*"], seg[column])


def revenue_mom(trends: DataFrame, by: Sequence[str] = (), filters: Filters = None) -> DataFrame:
    """(sum of revenue - sum of previous-month revenue) / the latter, as a fraction; 0 without a base."""
    g = apply_filters(trends, filters).groupBy(*by).agg(
        F.sum("revenue").alias("cur"), F.sum("prev_month_revenue").alias("prev"))
    return g.select(*by, as_double(F.coalesce(ratio(F.col("cur") - F.col("prev"), F.col("prev")),
                                              F.lit(0))).alias("revenue_mom"))


def ytd_revenue(trends: DataFrame, by: Sequence[str] = ("month",), filters: Filters = None) -> DataFrame:
    """Sum of the monthly year-to-date totals, per calendar month number by default."""
    out = apply_filters(trends, filters).groupBy(*by) \
        .agg(as_double(F.sum("ytd_revenue")).alias("ytd_revenue"))
    return out.orderBy(*by) if by else out


def state_revenue(wh: Warehouse, top: int = TOP_STATES, filters: Filters = None) -> DataFrame:
    """Delivered value of the ``top`` customer states with the highest value, ranked."""
    g = apply_filters(delivered_items(wh), filters).groupBy("customer_state").agg(
        F.sum("total_order_value").alias("state_revenue"))
    order = [F.col("state_revenue").desc(), F.col("customer_state").asc_nulls_last()]
    best = g.orderBy(*order).limit(top)
    # At most ``top`` rows remain.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "customer_state", as_double(F.col("state_revenue")).alias("state_revenue"))


def segment_counts(segments: DataFrame, by: Sequence[str] = (), filters: Filters = None) -> DataFrame:
    """Customer counts of the four segment groups, in one row (per ``by`` group)."""
    names = ["high_value_count", "at_risk_count", "growth_count", "low_priority_count"]
    return apply_filters(segments, filters).groupBy(*by).agg(
        *[count_true(F.col("segment_group") == grp).alias(name) for grp, name in zip(SEGMENT_GROUPS, names)])


def geo_measures(geo: DataFrame, by: Sequence[str] = (), filters: Filters = None) -> DataFrame:
    """Plain means of delivery days and late percentage over geography rows, and the on-time rate."""
    g = apply_filters(geo, filters).groupBy(*by).agg(
        _plain_mean("avg_delivery_days").alias("d"), _plain_mean("late_delivery_pct").alias("l"))
    return g.select(*by, as_double(F.col("d")).alias("avg_delivery_days"),
                    as_double(F.col("l")).alias("avg_late_delivery_pct"),
                    as_double(F.lit(100) - F.col("l")).alias("otd_rate_geo"))


def best_month_revenue(trends: DataFrame, by: Sequence[str] = (), filters: Filters = None) -> DataFrame:
    """The largest monthly item revenue (per ``by`` group)."""
    return apply_filters(trends, filters).groupBy(*by) \
        .agg(as_double(F.max("revenue")).alias("best_month_revenue"))


def latest_mom_growth(revenue_trends: DataFrame, filters: Filters = None) -> DataFrame:
    """MoM growth of the latest month present (among the selected rows) and whether it is non-negative."""
    latest = apply_filters(revenue_trends, filters).agg(F.max_by(F.struct("year", "month", "mom_growth_pct"),
                                         F.struct("year", "month")).alias("r"))
    g = F.col("r.mom_growth_pct")
    return latest.where(F.col("r").isNotNull()).select(
        F.col("r.year").alias("year"), F.col("r.month").alias("month"),
        as_double(g).alias("mom_growth_pct"), (g >= 0).alias("is_non_negative"))


def revenue_by_quarter(summary: DataFrame) -> DataFrame:
    """Net revenue summed by year and quarter."""
    return summary.groupBy("year", "quarter").agg(as_double(F.sum("net_revenue")).alias("net_revenue")) \
        .orderBy("year", "quarter")


def orders_vs_satisfaction(summary: DataFrame) -> DataFrame:
    """Orders and mean satisfaction by calendar month, all years pooled."""
    g = summary.groupBy("month", "month_name").agg(
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        as_double(_plain_mean("avg_satisfaction_score")).alias("avg_satisfaction_score"))
    return g.orderBy("month")


def segment_details(segments: DataFrame) -> DataFrame:
    """Customers, share, total and mean spend by segment group, segment and action."""
    g = segments.groupBy("segment_group", "customer_segment", "recommended_action").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("_m"), F.count("monetary").alias("_m_n"))
    # At most nine segment rows.
    everything = Window.partitionBy()
    return g.select(
        "segment_group", "customer_segment", "recommended_action", "customers",
        as_double(pct(F.col("customers"), F.sum("customers").over(everything))).alias("customer_share_pct"),
        as_double(F.col("_m")).alias("total_monetary"),
        as_double(mean_of(F.col("_m"), F.col("_m_n"))).alias("avg_monetary"),
    ).orderBy("segment_group", "customer_segment")


def state_performance(geo: DataFrame) -> DataFrame:
    """Geography rows rolled up to state: sums of revenue and orders, plain means of the rates."""
    g = geo.groupBy("state").agg(
        as_double(F.sum("total_revenue")).alias("total_revenue"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        as_double(_plain_mean("avg_delivery_days")).alias("avg_delivery_days"),
        as_double(_plain_mean("late_delivery_pct")).alias("late_delivery_pct"),
        as_double(_plain_mean("avg_review_score")).alias("avg_review_score"))
    return g.orderBy(F.col("total_revenue").desc(), "state")


def revenue_vs_ytd(trends: DataFrame) -> DataFrame:
    """Monthly item revenue beside its year-to-date running total."""
    return trends.select("month_date", as_double(F.col("revenue")).alias("revenue"),
                         as_double(F.col("ytd_revenue")).alias("ytd_revenue")).orderBy("month_date")


def _text(c: Column) -> Column:
    return c.cast("string")


def _new_prefixes(rows: DataFrame, names: list[str], who: str, prefix: str) -> DataFrame:
    """Distinct ``who`` at every level of a path, as numbers that add up.

    Per leaf, column ``<prefix>d`` counts those of its ``who`` that none of the leaves before
    it shares a value of level d with. Summed over the leaves below any value of level d,
    that is the number of distinct ``who`` there.
    """
    in_order = Window.partitionBy(who).orderBy(*names)
    shared = F.lit(len(names))
    for depth in range(len(names), 0, -1):
        same = F.lag(names[depth - 1]).over(in_order).eqNullSafe(F.col(names[depth - 1]))
        shared = F.when(same, shared).otherwise(depth - 1)
    shared = F.when(F.row_number().over(in_order) == 1, -1).otherwise(shared)
    return rows.select(*names, who).withColumn("_shared", shared).groupBy(*names).agg(
        *[F.count_if(F.col("_shared") < depth).alias(f"{prefix}{depth}") for depth in range(len(names) + 1)])


def drill_down(wh: Warehouse, segments: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Totals (value, distinct orders, distinct persons) at every level of the five drill paths.

    Each path is first reduced to one row per leaf, with counts that add up to distinct
    orders and persons at every level above, so the ``rollup`` over its levels only sums
    leaves. ``grouping_id`` tells how many levels a row groups, which keeps NULL data apart
    from rolled-up levels.
    """
    items = delivered_items(wh)
    # Only the path that shows a segment or tier joins it.
    enriched = {"segment": _with_segment(items, segments, "customer_segment", "left"),
                "seller": items.join(scorecard.select("seller_id", "seller_tier"), "seller_id", "left")}
    ts = F.col("purchase_timestamp")
    paths = {
        "date": [F.year(ts), F.quarter(ts), F.month(ts), F.dayofmonth(ts)],
        "geo": [F.col("customer_state"), F.col("customer_city"), F.col("customer_zip_code")],
        "product": [F.col("category_name_en"), F.col("product_id")],
        "segment": [F.col("customer_segment"), F.col("customer_unique_id")],
        "seller": [F.col("seller_tier"), F.col("seller_id")],
    }
    parts = []
    for path, levels in paths.items():
        n = len(levels)
        names = [f"_l{i + 1}" for i in range(n)]
        rows = enriched.get(path, items).select(*[lv.alias(nm) for lv, nm in zip(levels, names)],
                                                F.col("order_id").alias("_order"), F.col("customer_unique_id").alias("_person"),
                                                "total_order_value")
        leaves = rows.groupBy(*names).agg(F.sum("total_order_value").alias("_value")) \
            .unionByName(_new_prefixes(rows, names, "_order", "_orders"), allowMissingColumns=True) \
            .unionByName(_new_prefixes(rows, names, "_person", "_people"), allowMissingColumns=True)
        counts = [f"{what}{depth}" for what in ("_orders", "_people") for depth in range(n + 1)]
        rolled = leaves.rollup(*names).agg(F.sum("_value").alias("total_value"), *[F.sum(c).alias(c) for c in counts],
                                           F.grouping_id().alias("_gid"))
        depth = (F.lit(n) - F.bit_count(F.col("_gid"))).cast("int")

        def at_depth(what: str) -> Column:
            return F.get(F.array(*[f"{what}{d}" for d in range(n + 1)]), depth)

        cols = [F.lit(path).alias("path"), depth.alias("depth")]
        for i in range(4):
            if i < n:
                cols.append(F.when(depth > i, _text(F.col(names[i]))).alias(f"level{i + 1}"))
            else:
                cols.append(F.lit(None).cast("string").alias(f"level{i + 1}"))
        cols += [as_double(F.col("total_value")).alias("total_value"), at_depth("_orders").alias("orders"),
                 at_depth("_people").alias("people")]
        parts.append(rolled.select(cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
