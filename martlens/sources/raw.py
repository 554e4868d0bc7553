"""The nine raw marketplace exports: declared schemas and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .sinks import path_exists

# Declared column types of each raw export, in column order. Timestamps stay
# text; money is decimal(12,2); the spelling "lenght" is the export's own.
RAW_SCHEMAS: dict[str, str] = {
    "raw_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string"),
    "raw_order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date string, price decimal(12,2), freight_value decimal(12,2)"),
    "raw_customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"),
    "raw_products": (
        "product_id string, product_category_name string, product_name_lenght int, "
        "product_description_lenght int, product_photos_qty int, "
        "product_weight_g decimal(10,2), product_length_cm decimal(10,2), "
        "product_height_cm decimal(10,2), product_width_cm decimal(10,2)"),
    "raw_sellers": (
        "seller_id string, seller_zip_code_prefix string, seller_city string, "
        "seller_state string"),
    "raw_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(12,2)"),
    "raw_reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date string, "
        "review_answer_timestamp string"),
    "raw_geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat decimal(12,8), "
        "geolocation_lng decimal(12,8), geolocation_city string, geolocation_state string"),
    "raw_category_translation": (
        "product_category_name string, product_category_name_english string"),
}

RAW_TABLES = tuple(RAW_SCHEMAS)


def raw_columns(name: str) -> list[str]:
    """Column names of a raw table in declared order (no Spark session needed)."""
    return [part.split(" ", 1)[0] for part in RAW_SCHEMAS[name].split(", ")]


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw export stored as Parquet, projected onto its declared schema.

    Columns are selected by name and cast to the declared type, so a file
    written with wider or narrower physical types still yields the declared
    schema, and only the declared columns are scanned. A declared column that
    the file lacks is left out, so a profile can report it.
    """
    schema = raw_schema(name)
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns])


def read_raw_if_present(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Like :func:`read_raw`, but returns None when the table does not exist."""
    return read_raw(spark, root, name) if path_exists(spark, table_path(root, name)) else None
