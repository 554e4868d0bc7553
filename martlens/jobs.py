"""Runnable jobs: each takes a Spark session and the folder holding the raw
exports (``<name>.parquet`` per table) and returns its result as a DataFrame.

The analyses share one warehouse build per session and source folder
(:func:`martlens.plans.warehouse.warehouse_for`); jobs that write (staging,
the published warehouse, streams, exports) write under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from .plans import addresses, changes, complaints, customers, demand, explore, journeys, lateness, loading, measures, \
    nearest, operations, products, revenue, service, workload
from .plans import dimensions as dims
from .plans import facts as fct
from .plans import reload as rl
from .plans.warehouse import Warehouse, delivered_items, open_published, sales_items, warehouse_for
from .session import lasting_path, scratch_path
from .sources.raw import read_raw
from .sources.sinks import latest_published, write_table
from .sources.staging import load_staging, sanitize_cells as clean_cells, staged_table
from .streaming.orders import current_orders


def _wh(spark: SparkSession, source_root: str) -> Warehouse:
    return warehouse_for(spark, source_root)


def builds_root_for(spark: SparkSession, source_root: str) -> str:
    """Stable folder of published warehouse builds for one source folder."""
    return lasting_path(spark, "published", source_root)


# Sources, staging and data quality

def stage_raw_sources(spark: SparkSession, source_root: str) -> DataFrame:
    """Stage the raw exports (null tokens and control characters cleaned), write them,
    and profile each table."""
    return loading.stage_raw_sources(spark, source_root, lasting_path(spark, "staging", source_root))


def sanitize_cells(spark: SparkSession, source_root: str) -> DataFrame:
    """Review rows with the bulk loader's text cleaning: empty text to NULL, tabs and
    line breaks to spaces."""
    return clean_cells(read_raw(spark, source_root, "raw_reviews"))


def table_profile(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows, columns, repeated rows, share of NULL cells and required-column check of each staged table."""
    return loading.table_profiles(load_staging(spark, source_root),
                                  work_root=scratch_path(spark, "profiles"))


def null_profile(spark: SparkSession, source_root: str) -> DataFrame:
    """NULL count of every column of every staged table."""
    return loading.null_profiles(load_staging(spark, source_root),
                                 work_root=scratch_path(spark, "null-profiles"))


def check_constraints(spark: SparkSession, source_root: str) -> DataFrame:
    """Violations of the declared key, not-null and length rules on the staged tables."""
    return loading.check_constraints(load_staging(spark, source_root),
                                     work_root=scratch_path(spark, "constraints"))


def check_foreign_keys(spark: SparkSession, source_root: str) -> DataFrame:
    """Orphan references on the links the warehouse build joins on."""
    return loading.check_foreign_keys(load_staging(spark, source_root),
                                      work_root=scratch_path(spark, "foreign-keys"))


# Warehouse build

def dim_date(spark: SparkSession, source_root: str) -> DataFrame:
    """The calendar dimension (reports order dates that fall outside it)."""
    dims.report_calendar_coverage(staged_table(spark, source_root, "raw_orders"))
    return _wh(spark, source_root).dim_date


def dim_customer(spark: SparkSession, source_root: str) -> DataFrame:
    """The customer dimension: one row per order-level customer record."""
    return _wh(spark, source_root).dim_customer


def dim_product(spark: SparkSession, source_root: str) -> DataFrame:
    """The product dimension with English category names."""
    return _wh(spark, source_root).dim_product


def dim_seller(spark: SparkSession, source_root: str) -> DataFrame:
    """The seller dimension with cleaned city and state."""
    return _wh(spark, source_root).dim_seller


def dim_geography(spark: SparkSession, source_root: str) -> DataFrame:
    """The geography dimension: one sampled point per zip prefix."""
    return _wh(spark, source_root).dim_geography


def dim_payment_type(spark: SparkSession, source_root: str) -> DataFrame:
    """The payment method dimension, keyed in sorted order."""
    return _wh(spark, source_root).dim_payment_type


def dim_order_status(spark: SparkSession, source_root: str) -> DataFrame:
    """The order status dimension, keyed in sorted order."""
    return _wh(spark, source_root).dim_order_status


def delivery_measures(spark: SparkSession, source_root: str) -> DataFrame:
    """Parsed lifecycle timestamps, date keys, whole-day spans and the late flag per order row."""
    return fct.delivery_measures(staged_table(spark, source_root, "raw_orders"))


def latest_review(spark: SparkSession, source_root: str) -> DataFrame:
    """The score of each order's newest review."""
    return fct.latest_review(staged_table(spark, source_root, "raw_reviews"))


def fact_orders(spark: SparkSession, source_root: str) -> DataFrame:
    """The order-item fact table."""
    return _wh(spark, source_root).fact_orders


def fact_payments(spark: SparkSession, source_root: str) -> DataFrame:
    """The payment fact table."""
    return _wh(spark, source_root).fact_payments


def build_warehouse(spark: SparkSession, source_root: str) -> DataFrame:
    """Rebuild, check and publish the warehouse; row count and orphan keys per table."""
    return loading.build_warehouse(spark, source_root, builds_root_for(spark, source_root))


def load_summary(spark: SparkSession, source_root: str) -> DataFrame:
    """Row count of each table of the published warehouse (building it first if none is published)."""
    root = builds_root_for(spark, source_root)
    if latest_published(spark, root) is None:
        build_warehouse(spark, source_root)
    return loading.load_summary(open_published(spark, root))


def publish_views(spark: SparkSession, source_root: str) -> DataFrame:
    """Register the warehouse tables and the fourteen views for ad hoc SQL; row count per name."""
    return rl.publish_views(spark, _wh(spark, source_root))


# Analytical views

def rfm_segmentation(spark: SparkSession, source_root: str) -> DataFrame:
    """Recency, frequency and spend quintiles and a segment per customer."""
    return customers.rfm_segmentation(_wh(spark, source_root))


def cohort_retention(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of each first-purchase month cohort active N months later."""
    return customers.cohort_retention(_wh(spark, source_root))


def customer_ltv(spark: SparkSession, source_root: str) -> DataFrame:
    """Annual purchase frequency, two-year lifetime value and revenue quintile per customer."""
    return customers.customer_ltv(_wh(spark, source_root))


def market_basket(spark: SparkSession, source_root: str) -> DataFrame:
    """Category pairs bought together in at least ten orders, with support."""
    return products.market_basket(_wh(spark, source_root))


def pareto_analysis(spark: SparkSession, source_root: str) -> DataFrame:
    """Categories by item revenue with cumulative share and Star / Long Tail class."""
    return products.pareto_analysis(_wh(spark, source_root))


def logistics_performance(spark: SparkSession, source_root: str) -> DataFrame:
    """Delivery speed, lateness, freight and reviews of arrived items by customer state."""
    return operations.logistics_performance(_wh(spark, source_root))


def seller_scorecard(spark: SparkSession, source_root: str) -> DataFrame:
    """Quintile scores, composite score and tier of sellers with at least five orders."""
    return operations.seller_scorecard(_wh(spark, source_root))


def revenue_trends(spark: SparkSession, source_root: str) -> DataFrame:
    """Monthly delivered revenue with MoM, YoY and year-to-date columns."""
    return revenue.revenue_trends(_wh(spark, source_root))


def payment_analysis(spark: SparkSession, source_root: str) -> DataFrame:
    """Payment volume, instalments, exact median and monthly share by method and month."""
    return operations.payment_analysis(_wh(spark, source_root))


def category_performance(spark: SparkSession, source_root: str) -> DataFrame:
    """Growth-share quadrant of each category from two quarters' revenue."""
    return products.category_performance(_wh(spark, source_root))


# Reporting views

def executive_summary(spark: SparkSession, source_root: str) -> DataFrame:
    """Ten monthly KPIs of delivered sales."""
    return revenue.executive_summary(_wh(spark, source_root))


def customer_segments(spark: SparkSession, source_root: str) -> DataFrame:
    """RFM segments with a segment group and a recommended action."""
    return customers.customer_segments(customers.rfm_segmentation(_wh(spark, source_root)))


def geo_performance(spark: SparkSession, source_root: str) -> DataFrame:
    """Delivered sales and delivery figures by state and zip coordinates."""
    return revenue.geo_performance(_wh(spark, source_root))


def monthly_trends(spark: SparkSession, source_root: str) -> DataFrame:
    """Monthly delivered series with previous-month and year-to-date columns on item price."""
    return revenue.monthly_trends(_wh(spark, source_root))


# Exploratory analyses

def _segments(spark: SparkSession, source_root: str) -> DataFrame:
    return customers.customer_segments(customers.rfm_segmentation(_wh(spark, source_root), exact=True))


def sales_overview(spark: SparkSession, source_root: str) -> DataFrame:
    """One-row overview of delivered sales."""
    return explore.sales_overview(_wh(spark, source_root))


def yearly_sales(spark: SparkSession, source_root: str) -> DataFrame:
    """Delivered orders, persons and value per purchase year."""
    return explore.yearly_sales(_wh(spark, source_root))


def monthly_sales(spark: SparkSession, source_root: str) -> DataFrame:
    """Delivered orders, value and mean review per purchase month."""
    return explore.monthly_sales(_wh(spark, source_root))


def quarterly_sales(spark: SparkSession, source_root: str) -> DataFrame:
    """Delivered value and orders per purchase quarter."""
    return explore.quarterly_sales(_wh(spark, source_root))


def quarter_year_pivot(spark: SparkSession, source_root: str) -> DataFrame:
    """Quarterly revenue with years as columns."""
    return explore.quarter_year_pivot(explore.quarterly_sales(_wh(spark, source_root)))


def segment_profile(spark: SparkSession, source_root: str) -> DataFrame:
    """Size and mean spend, recency and frequency per segment."""
    return explore.segment_profile(_segments(spark, source_root))


def segment_group_summary(spark: SparkSession, source_root: str) -> DataFrame:
    """Customers, share, total and mean spend per segment group."""
    return explore.segment_group_summary(_segments(spark, source_root))


def rfm_points(spark: SparkSession, source_root: str) -> DataFrame:
    """Recency, frequency, spend and group per customer, spend under the cap."""
    return explore.rfm_points(_segments(spark, source_root))


def top_geographies(spark: SparkSession, source_root: str) -> DataFrame:
    """The fifteen geography rows with the highest revenue."""
    return explore.top_geographies(revenue.geo_performance(_wh(spark, source_root), exact=True))


def late_rate_bands(spark: SparkSession, source_root: str) -> DataFrame:
    """High / medium / low band of each geography row's late percentage."""
    return explore.late_rate_bands(revenue.geo_performance(_wh(spark, source_root), exact=True))


def delivery_speed_reviews(spark: SparkSession, source_root: str) -> DataFrame:
    """Mean review and item count per delivery-time bucket."""
    return explore.delivery_speed_reviews(_wh(spark, source_root))


def top_categories(spark: SparkSession, source_root: str) -> DataFrame:
    """The twenty categories with the highest item revenue."""
    return explore.top_categories(_wh(spark, source_root))


def pareto_curve(spark: SparkSession, source_root: str) -> DataFrame:
    """Cumulative revenue share against rank share of categories."""
    return explore.pareto_curve(_wh(spark, source_root))


def pareto_cutoff(spark: SparkSession, source_root: str) -> DataFrame:
    """Number and share of categories within the first 80% of revenue."""
    return explore.pareto_cutoff(explore.pareto_curve(_wh(spark, source_root), exact=True))


def payment_mix(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders, value, share, mean payment and instalments by payment method."""
    return explore.payment_mix(_wh(spark, source_root))


def installment_distribution(spark: SparkSession, source_root: str) -> DataFrame:
    """Credit card payments and mean value by instalment count."""
    return explore.installment_distribution(_wh(spark, source_root))


def headline_kpis(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue in millions, orders, mean review and on-time rate."""
    return explore.headline_kpis(_wh(spark, source_root))


# Dashboard measures and datasets

def _summary(spark: SparkSession, source_root: str) -> DataFrame:
    return revenue.executive_summary(_wh(spark, source_root), exact=True)


def _trends(spark: SparkSession, source_root: str) -> DataFrame:
    return revenue.monthly_trends(_wh(spark, source_root), exact=True)


def _geo(spark: SparkSession, source_root: str) -> DataFrame:
    return revenue.geo_performance(_wh(spark, source_root), exact=True)


def executive_measures(spark: SparkSession, source_root: str) -> DataFrame:
    """The six executive dashboard measures over all months."""
    return measures.executive_measures(_summary(spark, source_root))


def revenue_mom(spark: SparkSession, source_root: str) -> DataFrame:
    """Month-over-month revenue change as a fraction."""
    return measures.revenue_mom(_trends(spark, source_root))


def ytd_revenue(spark: SparkSession, source_root: str) -> DataFrame:
    """Sum of year-to-date totals per calendar month number."""
    return measures.ytd_revenue(_trends(spark, source_root))


def state_revenue(spark: SparkSession, source_root: str) -> DataFrame:
    """Delivered value of the ten states with the highest value."""
    return measures.state_revenue(_wh(spark, source_root))


def segment_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Customer counts of the four segment groups."""
    return measures.segment_counts(_segments(spark, source_root))


def geo_measures(spark: SparkSession, source_root: str) -> DataFrame:
    """Mean delivery days, mean late percentage and on-time rate over geography rows."""
    return measures.geo_measures(_geo(spark, source_root))


def best_month_revenue(spark: SparkSession, source_root: str) -> DataFrame:
    """The largest monthly item revenue."""
    return measures.best_month_revenue(_trends(spark, source_root))


def latest_mom_growth(spark: SparkSession, source_root: str) -> DataFrame:
    """MoM growth of the latest month and whether it is non-negative."""
    return measures.latest_mom_growth(revenue.revenue_trends(_wh(spark, source_root), exact=True))


def revenue_by_quarter(spark: SparkSession, source_root: str) -> DataFrame:
    """Net revenue by year and quarter."""
    return measures.revenue_by_quarter(_summary(spark, source_root))


def orders_vs_satisfaction(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders and mean satisfaction per calendar month, years pooled."""
    return measures.orders_vs_satisfaction(_summary(spark, source_root))


def segment_details(spark: SparkSession, source_root: str) -> DataFrame:
    """Customers, share and spend per segment group, segment and action."""
    return measures.segment_details(_segments(spark, source_root))


def state_performance(spark: SparkSession, source_root: str) -> DataFrame:
    """Geography rows rolled up to state."""
    return measures.state_performance(_geo(spark, source_root))


def revenue_vs_ytd(spark: SparkSession, source_root: str) -> DataFrame:
    """Monthly item revenue beside its year-to-date total."""
    return measures.revenue_vs_ytd(_trends(spark, source_root))


def sliced_measures(spark: SparkSession, source_root: str) -> DataFrame:
    """The executive measures per year, as the year slicer shows them."""
    return measures.sliced_measures(_summary(spark, source_root))


def drill_down(spark: SparkSession, source_root: str) -> DataFrame:
    """Totals at every level of the date, geography, product, segment and seller paths."""
    wh = _wh(spark, source_root)
    return measures.drill_down(wh, _segments(spark, source_root),
                               operations.seller_scorecard(wh))


def revenue_trends_calendar(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue trends with previous-month and previous-year values by calendar month."""
    return revenue.revenue_trends(_wh(spark, source_root), calendar_aligned=True)


def segment_sliced_measures(spark: SparkSession, source_root: str) -> DataFrame:
    """The executive measures per segment group and year."""
    return measures.measures_by_segment_group(_wh(spark, source_root), _segments(spark, source_root))


def sales_overview_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """The sales overview as (metric, value) rows."""
    return explore.overview_as_rows(explore.sales_overview(_wh(spark, source_root)))


# Service and pricing

def seller_cohort_retention(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of each monthly first-sale cohort of sellers that sells again N months later."""
    return customers.seller_cohort_retention(_wh(spark, source_root))


def delivery_promise_accuracy(spark: SparkSession, source_root: str) -> DataFrame:
    """Distribution of the days between promised and actual delivery by state and month."""
    return service.promise_accuracy(delivered_items(_wh(spark, source_root)))


def review_response_time(spark: SparkSession, source_root: str) -> DataFrame:
    """Time from a review's creation to its answer by score and month."""
    return service.response_time(staged_table(spark, source_root, "raw_reviews"))


def category_price_bands(spark: SparkSession, source_root: str) -> DataFrame:
    """Price quartiles of each category with sales and freight share per price band."""
    return service.price_bands(delivered_items(_wh(spark, source_root)))


def _current_orders(spark: SparkSession, source_root: str) -> DataFrame:
    return current_orders(staged_table(spark, source_root, "raw_orders"))


def payment_reconciliation(spark: SparkSession, source_root: str) -> DataFrame:
    """Every order's payments against its items and freight, and which orders don't add up."""
    items, payments = (staged_table(spark, source_root, t) for t in ("raw_order_items", "raw_payments"))
    return operations.payment_reconciliation(items, payments, _current_orders(spark, source_root))


def late_delivery_risk(spark: SparkSession, source_root: str) -> DataFrame:
    """Learn from past deliveries which orders come late, keep the model, and score newer orders."""
    tables = ("raw_order_items", "raw_customers", "raw_products", "raw_sellers")
    features = lateness.purchase_features(
        _current_orders(spark, source_root), *[staged_table(spark, source_root, t) for t in tables])
    # Learning and scoring read the features several times.
    features = write_table(features, scratch_path(spark, "late-risk-features"))
    model = lateness.learn_late_risk(features)
    if model is not None:
        model.write().overwrite().save(lasting_path(spark, "late-risk-model", source_root))
    return lateness.score_late_risk(model, features)


def nearest_sellers(spark: SparkSession, source_root: str) -> DataFrame:
    """The five closest sellers of each category for every customer zip."""
    wh = _wh(spark, source_root)
    return nearest.nearest_sellers(delivered_items(wh), wh.dim_customer, wh.dim_seller, wh.dim_geography)


def seller_open_orders(spark: SparkSession, source_root: str) -> DataFrame:
    """How many orders each seller has in hand over time, and the most at once."""
    return workload.open_orders(workload.order_spans(
        staged_table(spark, source_root, "raw_order_items"), _current_orders(spark, source_root)))


def product_return_risk(spark: SparkSession, source_root: str) -> DataFrame:
    """Low-score share of each product's reviews against that of its category."""
    return products.return_risk(delivered_items(_wh(spark, source_root)))


def review_complaint_terms(spark: SparkSession, source_root: str) -> DataFrame:
    """Words that are commoner in unhappy than in other reviews of each category."""
    reviews, items = (staged_table(spark, source_root, t) for t in ("raw_reviews", "raw_order_items"))
    return complaints.complaint_terms(reviews, items, _wh(spark, source_root).dim_product)


def revenue_change_drivers(spark: SparkSession, source_root: str) -> DataFrame:
    """What explains the revenue change from the second to the third quarter of 2018."""
    return changes.revenue_drivers(delivered_items(_wh(spark, source_root)), 2018, 3)


def delivery_delay_changes(spark: SparkSession, source_root: str) -> DataFrame:
    """When the delivery time between two states shifted for good."""
    return changes.delay_changes(delivered_items(_wh(spark, source_root)))


def category_demand_forecast(spark: SparkSession, source_root: str) -> DataFrame:
    """Weekly items to expect of each category and customer state in the eight weeks from August 6, 2018."""
    return demand.forecast_demand(sales_items(_wh(spark, source_root)), date(2018, 8, 6))


# What people buy next

def next_category_sequences(spark: SparkSession, source_root: str) -> DataFrame:
    """Categories that at least ten persons bought one after another."""
    return journeys.category_paths(delivered_items(_wh(spark, source_root)))


def repeat_purchase_survival(spark: SparkSession, source_root: str) -> DataFrame:
    """Chance that a new customer orders again within N days."""
    return journeys.repeat_purchase_survival(delivered_items(_wh(spark, source_root)), customers.AS_OF)


# Addresses

def customer_address_history(spark: SparkSession, source_root: str) -> DataFrame:
    """Where each person lived from when to when, as their orders tell."""
    return addresses.address_history(staged_table(spark, source_root, "raw_customers"),
                                     _current_orders(spark, source_root))


def city_standardization(spark: SparkSession, source_root: str) -> DataFrame:
    """One standard name for every spelling of a city."""
    return addresses.city_standardization(
        {t: staged_table(spark, source_root, t) for t in addresses.PLACE_COLUMNS})


def city_misspellings(spark: SparkSession, source_root: str) -> DataFrame:
    """City names of one state that are one or two letters apart."""
    return addresses.city_misspellings(city_standardization(spark, source_root))


# Approximate aggregates

def payment_median_approx(spark: SparkSession, source_root: str) -> DataFrame:
    """Approximate median payment by method and month (fixed memory per group)."""
    return operations.payment_median_approx(_wh(spark, source_root))


def monthly_people_approx(spark: SparkSession, source_root: str) -> DataFrame:
    """Approximate distinct buying persons per month."""
    return revenue.monthly_people_approx(_wh(spark, source_root))


# Scheduled chains

def nightly_full_reload(spark: SparkSession, source_root: str) -> DataFrame:
    """Rerun the whole chain from the raw exports and rewrite every output; row count per output."""
    return rl.nightly_full_reload(spark, source_root, builds_root_for(spark, source_root),
                                  lasting_path(spark, "nightly", source_root))


def dashboard_refresh(spark: SparkSession, source_root: str) -> DataFrame:
    """Export the dashboard dataset together; row count per output."""
    return rl.dashboard_refresh(spark, _wh(spark, source_root), lasting_path(spark, "dashboard", source_root))


# Streams

def orders_stream_upsert(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream the order export and keep one current row per order."""
    from .streaming.orders import run_orders_upsert
    return run_orders_upsert(spark, source_root, lasting_path(spark, "orders-stream", source_root))


def review_stream_latest(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream the reviews and keep each order's latest review score."""
    from .streaming.reviews import run_review_latest
    return run_review_latest(spark, source_root, lasting_path(spark, "review-stream", source_root))


def daily_sales_stream(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream the order items and keep running daily delivered sales."""
    from .streaming.sales import run_daily_sales
    return run_daily_sales(spark, source_root, lasting_path(spark, "sales-stream", source_root))


def event_sessions_stream(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream the user events and keep each user's visits with the purchases in them."""
    from .streaming.sessions import run_sessions
    return run_sessions(spark, source_root, lasting_path(spark, "event-sessions-stream", source_root))
