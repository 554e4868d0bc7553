"""Publishing for ad hoc SQL, the nightly full reload and the dashboard dataset export."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import union_all
from ..sources.sinks import write_table
from . import customers, explore, loading, measures, operations, products, revenue
from .warehouse import TABLES, Warehouse, open_published

# Names under which the analytical and reporting views are published.
VIEW_NAMES = {
    "view_rfm_segmentation": lambda wh: customers.rfm_segmentation(wh),
    "view_cohort_retention": lambda wh: customers.cohort_retention(wh),
    "view_customer_ltv": lambda wh: customers.customer_ltv(wh),
    "view_market_basket": lambda wh: products.market_basket(wh),
    "view_pareto_analysis": lambda wh: products.pareto_analysis(wh),
    "view_logistics_performance": lambda wh: operations.logistics_performance(wh),
    "view_seller_scorecard": lambda wh: operations.seller_scorecard(wh),
    "view_revenue_trends": lambda wh: revenue.revenue_trends(wh),
    "view_payment_analysis": lambda wh: operations.payment_analysis(wh),
    "view_category_performance": lambda wh: products.category_performance(wh),
    "vw_executive_summary": lambda wh: revenue.executive_summary(wh),
    "vw_customer_segments": lambda wh: customers.customer_segments(customers.rfm_segmentation(wh)),
    "vw_geo_performance": lambda wh: revenue.geo_performance(wh),
    "vw_monthly_trends": lambda wh: revenue.monthly_trends(wh),
}


def _row_counts(spark: SparkSession, names: list[str], kind: str) -> DataFrame:
    return union_all([spark.table(n).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                      .select(F.lit(n).alias("name"), F.lit(kind).alias("kind"), "row_count")
                      for n in names])


def publish_views(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Register the nine warehouse tables and the fourteen views as temporary views,
    so analysts can query them by name with ``spark.sql``; returns each name with its row count."""
    for name in TABLES:
        wh[name].createOrReplaceTempView(name)
    for name, build in VIEW_NAMES.items():
        build(wh).createOrReplaceTempView(name)
    return _row_counts(spark, list(TABLES), "table").unionByName(
        _row_counts(spark, list(VIEW_NAMES), "view"))


def _exact_views(wh: Warehouse):
    """Builders of the exact (decimal) views the measures are evaluated over."""
    def segs():
        return customers.customer_segments(customers.rfm_segmentation(wh, exact=True))

    def summary():
        return revenue.executive_summary(wh, exact=True)

    def trends():
        return revenue.monthly_trends(wh, exact=True)

    def geo():
        return revenue.geo_performance(wh, exact=True)

    return segs, summary, trends, geo


def _all_outputs(wh: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """Every view and measure of the warehouse, by output name."""
    segs, summary, trends, geo = _exact_views(wh)
    out: dict[str, Callable[[], DataFrame]] = {n: (lambda b=b: b(wh)) for n, b in VIEW_NAMES.items()}
    out.update({
        "sales_overview": lambda: explore.sales_overview(wh),
        "yearly_sales": lambda: explore.yearly_sales(wh),
        "monthly_sales": lambda: explore.monthly_sales(wh),
        "quarterly_sales": lambda: explore.quarterly_sales(wh),
        "quarter_year_pivot": lambda: explore.quarter_year_pivot(explore.quarterly_sales(wh)),
        "segment_profile": lambda: explore.segment_profile(segs()),
        "segment_group_summary": lambda: explore.segment_group_summary(segs()),
        "rfm_points": lambda: explore.rfm_points(segs()),
        "top_geographies": lambda: explore.top_geographies(geo()),
        "late_rate_bands": lambda: explore.late_rate_bands(geo()),
        "delivery_speed_reviews": lambda: explore.delivery_speed_reviews(wh),
        "top_categories": lambda: explore.top_categories(wh),
        "pareto_curve": lambda: explore.pareto_curve(wh),
        "pareto_cutoff": lambda: explore.pareto_cutoff(explore.pareto_curve(wh, exact=True)),
        "payment_mix": lambda: explore.payment_mix(wh),
        "installment_distribution": lambda: explore.installment_distribution(wh),
        "headline_kpis": lambda: explore.headline_kpis(wh),
    })
    out.update(dashboard_measures(wh, segs, summary, trends, geo))
    return out


def dashboard_measures(wh: Warehouse, segs, summary, trends, geo) -> dict[str, Callable[[], DataFrame]]:
    return {
        "executive_measures": lambda: measures.executive_measures(summary()),
        "revenue_mom": lambda: measures.revenue_mom(trends()),
        "ytd_revenue": lambda: measures.ytd_revenue(trends()),
        "state_revenue": lambda: measures.state_revenue(wh),
        "segment_counts": lambda: measures.segment_counts(segs()),
        "geo_measures": lambda: measures.geo_measures(geo()),
        "best_month_revenue": lambda: measures.best_month_revenue(trends()),
        "latest_mom_growth": lambda: measures.latest_mom_growth(revenue.revenue_trends(wh, exact=True)),
        "revenue_by_quarter": lambda: measures.revenue_by_quarter(summary()),
        "orders_vs_satisfaction": lambda: measures.orders_vs_satisfaction(summary()),
        "segment_details": lambda: measures.segment_details(segs()),
        "state_performance": lambda: measures.state_performance(geo()),
        "revenue_vs_ytd": lambda: measures.revenue_vs_ytd(trends()),
        "sliced_measures": lambda: measures.sliced_measures(summary()),
    }


def _export(spark: SparkSession, outputs: dict[str, Callable[[], DataFrame]], root: str,
            parallelism: int = 4) -> DataFrame:
    """Write each output as Parquet under ``root`` (several Spark jobs at a time) and
    report its row count from the written files."""
    def run(name: str) -> DataFrame:
        written = write_table(outputs[name](), f"{root.rstrip('/')}/{name}")
        return written.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")) \
            .select(F.lit(name).alias("output"), "row_count")

    # Shared inputs (scores, monthly views) are built once before the concurrent writes.
    first, rest = list(outputs)[:1], list(outputs)[1:]
    parts = [run(n) for n in first]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts += list(pool.map(run, rest))
    return union_all(parts)


def nightly_full_reload(spark: SparkSession, source_root: str, builds_root: str,
                        output_root: str) -> DataFrame:
    """Rerun the whole chain from the raw exports: stage and profile the sources,
    rebuild, check and publish the warehouse, publish the views, and write every
    view and measure under ``output_root``, replacing the previous outputs.
    Returns each output's row count (the staging profile and load report included)."""
    profile = loading.stage_raw_sources(spark, source_root, f"{output_root}/staging")
    written_profile = write_table(profile, f"{output_root}/outputs/stage_profile")
    loading.build_warehouse(spark, source_root, builds_root)
    wh = open_published(spark, builds_root)
    publish_views(spark, wh)
    report = _export(spark, _all_outputs(wh), f"{output_root}/outputs")
    stage = written_profile.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")) \
        .select(F.lit("stage_profile").alias("output"), "row_count")
    return stage.unionByName(report)


def dashboard_refresh(spark: SparkSession, wh: Warehouse, export_root: str) -> DataFrame:
    """Export the dashboard dataset together: the four reporting views, the calendar,
    the order fact, the customer dimension and every dashboard measure."""
    segs, summary, trends, geo = _exact_views(wh)
    outputs: dict[str, Callable[[], DataFrame]] = {
        "vw_executive_summary": lambda: revenue.executive_summary(wh),
        "vw_customer_segments": lambda: customers.customer_segments(customers.rfm_segmentation(wh)),
        "vw_geo_performance": lambda: revenue.geo_performance(wh),
        "vw_monthly_trends": lambda: revenue.monthly_trends(wh),
        "dim_date": lambda: wh.dim_date,
        "fact_orders": lambda: wh.fact_orders,
        "dim_customer": lambda: wh.dim_customer,
    }
    outputs.update(dashboard_measures(wh, segs, summary, trends, geo))
    return _export(spark, outputs, export_root)
