"""Warehouse tables: contents against DuckDB, dense keys, publication and rebuild."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martlens import jobs
from martlens.plans.facts import lifecycle_measures
from martlens.plans.loading import build_warehouse
from martlens.plans.warehouse import TABLE_SCHEMAS, Warehouse, open_published, sales_items
from martlens.sources.raw import RAW_TABLES, raw_schema, table_path

from .compare import duckdb_result, mismatches, rows_of

# DuckDB rows of each dimension without its surrogate key.
DIMENSION_SQL = {
    "dim_customer": """
        SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS customer_zip_code,
               lower(trim(customer_city, ' ')) AS customer_city, upper(trim(customer_state, ' ')) AS customer_state
        FROM s_customers""",
    "dim_seller": """
        SELECT seller_id, seller_zip_code_prefix AS seller_zip_code, lower(trim(seller_city, ' ')) AS seller_city,
               upper(trim(seller_state, ' ')) AS seller_state FROM s_sellers""",
    "dim_product": """
        SELECT p.product_id, p.product_category_name AS category_name_pt,
               CASE WHEN p.product_category_name IS NULL THEN NULL
                    ELSE coalesce(t.product_category_name_english, p.product_category_name) END AS category_name_en,
               product_name_lenght AS product_name_length, product_description_lenght AS product_description_length,
               product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
        FROM s_products p LEFT JOIN s_category_translation t ON p.product_category_name = t.product_category_name""",
    "dim_geography": """
        SELECT zip_code_prefix, latitude, longitude, lower(trim(city, ' ')) AS city, upper(trim(state, ' ')) AS state
        FROM (SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS latitude,
                     geolocation_lng AS longitude, geolocation_city AS city, geolocation_state AS state,
                     row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geolocation_lat NULLS LAST,
                       geolocation_lng NULLS LAST, geolocation_city NULLS LAST, geolocation_state NULLS LAST) AS rn
              FROM s_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL) WHERE rn = 1""",
}
KEYS = {"dim_customer": "customer_key", "dim_seller": "seller_key", "dim_product": "product_key",
        "dim_geography": "geo_key"}


def _duckdb_rows(root, body):
    from martlens.plans.oracle import SALES_ITEMS_SQL
    return duckdb_result(root, f"WITH {SALES_ITEMS_SQL} {body}")


@pytest.mark.parametrize("name", sorted(DIMENSION_SQL))
def test_dimension_rows_and_dense_keys(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    key = KEYS[name]
    keys = sorted(r[0] for r in df.select(key).collect())
    assert keys == list(range(1, len(keys) + 1))
    cols = [c for c in df.columns if c != key]
    bad = mismatches(rows_of(df.toPandas(), cols), rows_of(_duckdb_rows(odd, DIMENSION_SQL[name]), cols))
    assert not bad, bad[:3]


def test_fact_rows_match_sales_items(spark, odd):
    fo = jobs.fact_orders(spark, odd)
    keys = sorted(r[0] for r in fo.select("order_item_key").collect())
    assert keys == list(range(1, len(keys) + 1))
    cols = ["order_id", "order_item_id", "price", "total_order_value", "review_score", "order_status_raw",
            "delivery_days_actual", "is_late_delivery"]
    ref = _duckdb_rows(odd, "SELECT * FROM fi")
    bad = mismatches(rows_of(fo.toPandas(), cols), rows_of(ref, cols))
    assert not bad, bad[:3]


def test_fact_payments_rows(spark, odd):
    fp = jobs.fact_payments(spark, odd).join(jobs.dim_payment_type(spark, odd), "payment_type_key")
    cols = ["order_id", "purchase_date_key", "payment_type", "payment_installments", "payment_value"]
    ref = _duckdb_rows(odd, "SELECT * FROM pay")
    bad = mismatches(rows_of(fp.toPandas(), cols), rows_of(ref, cols))
    assert not bad, bad[:3]


def test_build_publishes_and_rebuild_is_identical(spark, tiny, workdir):
    report = {r["table_name"]: (r["row_count"], r["orphan_keys"])
              for r in build_warehouse(spark, tiny, workdir).collect()}
    first = open_published(spark, workdir)
    assert {n: c for n, (c, _) in report.items()} == {n: first[n].count() for n in report}
    assert all(o == 0 for _, o in report.values())
    build_warehouse(spark, tiny, workdir)
    second = open_published(spark, workdir)
    assert second.path != first.path
    for name in report:
        a, b = first[name], second[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_build_refuses_incomplete_sources(spark, workdir):
    tables = {name: [] for name in RAW_TABLES if name != "raw_sellers"}
    root = os.path.join(workdir, "src")
    for name in tables:
        spark.createDataFrame([], raw_schema(name)).write.parquet(table_path(root, name))
    with pytest.raises(FileNotFoundError):
        build_warehouse(spark, root, os.path.join(workdir, "builds"))


def test_load_summary_counts(spark, tiny):
    summary = {r["table_name"]: r["row_count"] for r in jobs.load_summary(spark, tiny).collect()}
    assert summary["dim_date"] == 1461
    assert summary["fact_orders"] == jobs.fact_orders(spark, tiny).count()


def test_approximate_median_and_people(spark, odd):
    exact = {(r["payment_type"], r["year"], r["month"]): r for r in jobs.payment_analysis(spark, odd).collect()}
    pay = jobs.fact_payments(spark, odd).join(jobs.dim_payment_type(spark, odd), "payment_type_key") \
        .withColumn("year", (F.col("purchase_date_key") / 10000).cast("int")) \
        .withColumn("month", (F.col("purchase_date_key") / 100 % 100).cast("int"))
    values = {}
    for r in pay.select("payment_type", "year", "month", "payment_value").collect():
        values.setdefault((r[0], r[1], r[2]), []).append(float(r[3]))
    for r in jobs.payment_median_approx(spark, odd).collect():
        key = (r["payment_type"], r["year"], r["month"])
        assert r["transaction_count"] == exact[key]["transaction_count"]
        ordered = sorted(values[key])
        n = len(ordered)
        band = max(1.0, 0.01 * n)
        positions = [i + 1 for i, v in enumerate(ordered) if v == r["approx_median_payment_value"]]
        assert any(abs(p - (n + 1) / 2) <= band for p in positions), key
    people = {(r["year"], r["month"]): r["approx_people"] for r in jobs.monthly_people_approx(spark, odd).collect()}
    items = jobs.executive_summary(spark, odd).collect()
    for r in items:
        assert abs(people[(r["year"], r["month"])] - r["unique_customers"]) <= 0.05 * r["unique_customers"]


def test_chains_and_views_run(spark, tiny):
    views = {r["name"]: r["row_count"] for r in jobs.publish_views(spark, tiny).collect()}
    assert views["vw_executive_summary"] == jobs.executive_summary(spark, tiny).count()
    assert spark.sql("SELECT count(*) FROM view_rfm_segmentation").first()[0] == views["view_rfm_segmentation"]
    exported = {r["output"]: r["row_count"] for r in jobs.dashboard_refresh(spark, tiny).collect()}
    assert exported["fact_orders"] == jobs.fact_orders(spark, tiny).count()
    nightly = {r["output"]: r["row_count"] for r in jobs.nightly_full_reload(spark, tiny).collect()}
    assert nightly["stage_profile"] == 9 and nightly["executive_measures"] == 1


def test_joins_shuffle_no_columns_that_follow_from_others(spark):
    wh = Warehouse({name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()})
    plan = sales_items(wh)._jdf.queryExecution().optimizedPlan().toString()
    below_joins = plan[plan.index("Join "):]
    for column in (*lifecycle_measures(), "total_order_value"):
        assert not any(column + "#" in line for line in below_joins.splitlines() if "Project [" in line), column
