"""The seven dimensions of the star schema, built from staged sources."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns
from ..functions.exprs import parse_ts, trim_lower, trim_upper
from ..operators.latest import first_per_key
from ..operators.ranking import dense_keys, keys_in_place, source_row_ids, with_row_number

log = logging.getLogger(__name__)

CALENDAR_START = "2016-01-01"
CALENDAR_END = "2019-12-31"
FISCAL_START_MONTH = 4


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
             fiscal_start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar and fiscal attributes."""
    n_days = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    days = spark.range(0, n_days, numPartitions=max(1, min(8, n_days // 512 + 1)))
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return days.select(calendar_columns(d, fiscal_start_month))


def dates_outside_calendar(orders: DataFrame, start: str = CALENDAR_START,
                           end: str = CALENDAR_END) -> DataFrame:
    """Count order timestamps (purchase, delivery, estimate) whose date lies outside the calendar.

    One row: ``outside`` and the span ``lo``..``hi`` of all parsed order dates.
    A non-zero count means some fact date keys will match no calendar day.
    """
    stamps = orders.select(F.explode(F.array(
        F.to_date(parse_ts("order_purchase_timestamp")),
        F.to_date(parse_ts("order_delivered_customer_date")),
        F.to_date(parse_ts("order_estimated_delivery_date")))).alias("d")).where(F.col("d").isNotNull())
    first_day, last_day = F.lit(start).cast("date"), F.lit(end).cast("date")
    return stamps.agg(
        F.count_if((F.col("d") < first_day) | (F.col("d") > last_day)).alias("outside"),
        F.min("d").alias("lo"), F.max("d").alias("hi"))


def report_calendar_coverage(orders: DataFrame, start: str = CALENDAR_START,
                             end: str = CALENDAR_END) -> int:
    """Log and return the number of order timestamps outside the calendar."""
    row = dates_outside_calendar(orders, start, end).first()
    if row["outside"]:
        log.warning("%d order timestamps fall outside the calendar %s..%s (orders span %s..%s)",
                    row["outside"], start, end, row["lo"], row["hi"])
    return int(row["outside"])


def cleaned_customers(customers: DataFrame) -> DataFrame:
    """Staged customer records with trimmed lower-case city and trimmed upper-case state
    (and any ``_``-prefixed helper columns of the input)."""
    return customers.select(
        "customer_id", "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("customer_zip_code"),
        trim_lower("customer_city").alias("customer_city"),
        trim_upper("customer_state").alias("customer_state"),
        *[c for c in customers.columns if c.startswith("_")])


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per staged customer record (repeats kept), cleaned and keyed."""
    # Exact copies of a customer record are kept, each with its own key.
    return keys_in_place(cleaned_customers(source_row_ids(customers, "_row")), "customer_key", ["_row"]).drop("_row")


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product with the English category (falling back to the local
    name) and the corrected ``length`` column names."""
    names = translation.select(
        F.col("product_category_name").alias("_cat"),
        F.col("product_category_name_english").alias("_cat_en"))
    joined = products.join(names, products.product_category_name == names._cat,
                           "left")
    out = joined.select(
        "product_id",
        F.col("product_category_name").alias("category_name_pt"),
        F.when(F.col("product_category_name").isNull(), F.lit(None).cast("string"))
         .otherwise(F.coalesce("_cat_en", "product_category_name")).alias("category_name_en"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm")
    return dense_keys(out, "product_key", ["product_id"])


def dim_seller(sellers: DataFrame) -> DataFrame:
    """One row per seller with cleaned city and state."""
    out = sellers.select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("seller_zip_code"),
        trim_lower("seller_city").alias("seller_city"),
        trim_upper("seller_state").alias("seller_state"))
    return dense_keys(out, "seller_key", ["seller_id"])


def dim_geography(geolocation: DataFrame) -> DataFrame:
    """One whole sampled point per zip prefix: the row with the lowest latitude,
    longitude, raw city and raw state (NULLs last), with cleaned city and state."""
    points = geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull())
    chosen = first_per_key(points, ["geolocation_zip_code_prefix"], [
        F.col("geolocation_lat").asc_nulls_last(), F.col("geolocation_lng").asc_nulls_last(),
        F.col("geolocation_city").asc_nulls_last(), F.col("geolocation_state").asc_nulls_last()])
    out = chosen.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("latitude"),
        F.col("geolocation_lng").alias("longitude"),
        trim_lower("geolocation_city").alias("city"),
        trim_upper("geolocation_state").alias("state"))
    return dense_keys(out, "geo_key", ["zip_code_prefix"])


def dim_payment_type(payments: DataFrame) -> DataFrame:
    """Distinct non-null payment methods, keyed 1..n in ascending binary order."""
    methods = payments.select("payment_type").where(F.col("payment_type").isNotNull()).distinct()
    keyed = with_row_number(methods, [F.col("payment_type").asc()], "payment_type_key")
    return keyed.select("payment_type_key", "payment_type")


def dim_order_status(orders: DataFrame) -> DataFrame:
    """Distinct non-null order statuses, keyed 1..n in ascending binary order."""
    statuses = orders.select("order_status").where(F.col("order_status").isNotNull()).distinct()
    keyed = with_row_number(statuses, [F.col("order_status").asc()], "status_key")
    return keyed.select("status_key", "order_status")
