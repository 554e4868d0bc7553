"""The star-schema warehouse: build, materialize, check, publish and reuse.

A build stages the nine raw sources, builds the seven dimensions, then the
two facts, writing each as Parquet (facts partitioned by purchase year) into a
fresh build folder. Readers use materialized tables, so the surrogate keys a
fact carries always match the dimension rows they were taken from.
"""

from __future__ import annotations

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import with_packed_ids, with_unpacked_ids
from ..session import scratch_path
from ..sources.sinks import latest_published, mark_published, write_table
from ..sources.staging import Staging, load_staging
from . import dimensions as dims
from . import facts

DIMENSIONS = ("dim_date", "dim_customer", "dim_product", "dim_seller", "dim_geography",
              "dim_payment_type", "dim_order_status")
FACTS = ("fact_orders", "fact_payments")
TABLES = DIMENSIONS + FACTS
PARTITION_COLUMN = "purchase_year"

# Column types of the published tables, as written (facts carry their
# partition column last).
TABLE_SCHEMAS = {
    "dim_date": ("date_key int, full_date date, year int, quarter int, month int, month_name string, "
                 "day_of_month int, day_of_week int, day_name string, week_of_year int, "
                 "is_weekend boolean, fiscal_year int, fiscal_quarter int"),
    "dim_customer": ("customer_key bigint, customer_id string, customer_unique_id string, "
                     "customer_zip_code string, customer_city string, customer_state string"),
    "dim_product": ("product_key bigint, product_id string, category_name_pt string, "
                    "category_name_en string, product_name_length int, product_description_length int, "
                    "product_photos_qty int, product_weight_g decimal(10,2), "
                    "product_length_cm decimal(10,2), product_height_cm decimal(10,2), "
                    "product_width_cm decimal(10,2)"),
    "dim_seller": ("seller_key bigint, seller_id string, seller_zip_code string, seller_city string, "
                   "seller_state string"),
    "dim_geography": ("geo_key bigint, zip_code_prefix string, latitude decimal(12,8), "
                      "longitude decimal(12,8), city string, state string"),
    "dim_payment_type": "payment_type_key bigint, payment_type string",
    "dim_order_status": "status_key bigint, order_status string",
    "fact_orders": ("order_item_key bigint, order_id string, order_item_id int, purchase_date_key int, "
                    "delivery_date_key int, estimated_delivery_date_key int, customer_key bigint, "
                    "product_key bigint, seller_key bigint, status_key bigint, price decimal(12,2), "
                    "shipping_cost decimal(12,2), total_order_value decimal(12,2), "
                    "purchase_timestamp timestamp_ntz, delivered_timestamp timestamp_ntz, "
                    "estimated_delivery_date timestamp_ntz, delivery_days_actual int, "
                    "delivery_days_estimated int, delivery_delay_days int, is_late_delivery boolean, "
                    "review_score int, order_status_raw string, purchase_year int"),
    "fact_payments": ("payment_key bigint, order_id string, purchase_date_key int, customer_key bigint, "
                      "payment_type_key bigint, payment_sequential int, payment_installments int, "
                      "payment_value decimal(12,2), purchase_year int"),
}


@dataclass
class WarehouseParams:
    """Calendar bounds of the date dimension and its fiscal year start."""

    calendar_start: str = dims.CALENDAR_START
    calendar_end: str = dims.CALENDAR_END
    fiscal_start_month: int = dims.FISCAL_START_MONTH


# Dimensions whose written keys a fact carries.
FACT_DIMENSIONS = {
    "fact_orders": ("dim_customer", "dim_product", "dim_seller", "dim_order_status"),
    "fact_payments": ("dim_customer", "dim_payment_type"),
}


@dataclass
class Warehouse:
    """The nine warehouse tables of one build."""

    tables: dict[str, DataFrame]
    path: str | None = None
    params: WarehouseParams = field(default_factory=WarehouseParams)
    lock: threading.RLock = field(default_factory=threading.RLock, repr=False, compare=False)

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in TABLES or name in tables:
            return tables[name]
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def derived(self, name: str, build) -> DataFrame:
        """A table derived from this build, computed once and then reused.

        Used for results that are costly to compute and feed several
        analyses (customer scores, seller scores); ``build`` must return a
        DataFrame over files written in the shared folder, not a cache.
        """
        key = "_derived_" + name
        with self.lock:
            if key not in self.tables:
                self.tables[key] = build()
            return self.tables[key]


class TablesOnDemand(dict):
    """The tables of a build, each built and written into ``path`` when first needed.

    A fact is built from the written dimensions, so its keys refer to exactly
    the rows that readers see. Tables that do not depend on each other are
    written by concurrent Spark jobs, which keeps the cluster busy when some of
    them are small. Reviews and translations only add columns: without them the
    facts have no scores and the products keep their local category names.
    """

    def __init__(self, spark: SparkSession, staging: Staging, path: str, params: WarehouseParams,
                 parallelism: int = 4):
        super().__init__()
        self.spark, self.staging, self.path, self.params = spark, staging, path, params
        self.parallelism, self.lock = parallelism, threading.RLock()

    def __missing__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        self.need([name])
        return self[name]

    def need(self, names) -> None:
        """Build the named tables, and the dimensions they refer to, unless they are there."""
        with self.lock:
            wanted = [d for name in names for d in (*FACT_DIMENSIONS.get(name, ()), name)]
            for group, partition_by in ((DIMENSIONS, ()), (FACTS, [PARTITION_COLUMN])):
                missing = {n: self._plan(n) for n in dict.fromkeys(wanted) if n in group and n not in self}
                self.update(_write_all(self.spark, missing, self.path, self.parallelism, partition_by))
            for name in FACTS:
                if name in self and PARTITION_COLUMN in self[name].columns:
                    self[name] = self[name].drop(PARTITION_COLUMN)

    def _plan(self, name: str):
        s, params = self.staging, self.params
        return {
            "dim_date": lambda: dims.dim_date(self.spark, params.calendar_start, params.calendar_end,
                                              params.fiscal_start_month),
            "dim_customer": lambda: dims.dim_customer(s["raw_customers"]),
            "dim_product": lambda: dims.dim_product(s["raw_products"], s.or_empty(self.spark, "raw_category_translation")),
            "dim_seller": lambda: dims.dim_seller(s["raw_sellers"]),
            "dim_geography": lambda: dims.dim_geography(s["raw_geolocation"]),
            "dim_payment_type": lambda: dims.dim_payment_type(s["raw_payments"]),
            "dim_order_status": lambda: dims.dim_order_status(s["raw_orders"]),
            "fact_orders": lambda: with_year(facts.fact_orders(
                s["raw_order_items"], s["raw_orders"], s.or_empty(self.spark, "raw_reviews"),
                *[self[d] for d in FACT_DIMENSIONS["fact_orders"]])),
            "fact_payments": lambda: with_year(facts.fact_payments(
                s["raw_payments"], s["raw_orders"], *[self[d] for d in FACT_DIMENSIONS["fact_payments"]])),
        }[name]


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.floor(F.col("purchase_date_key") / 10000).cast("int"))


def materialize_build(spark: SparkSession, staging: Staging, path: str,
                      params: WarehouseParams | None = None, parallelism: int = 4) -> Warehouse:
    """Build all nine tables into ``path`` and return them read back from Parquet."""
    params = params or WarehouseParams()
    staging.require_complete()
    tables = TablesOnDemand(spark, staging, path, params, parallelism)
    tables.need(TABLES)
    return Warehouse({name: tables[name] for name in TABLES}, path, params)


def _write_all(spark: SparkSession, plans: dict, path: str, parallelism: int,
               partition_by=()) -> dict[str, DataFrame]:
    """Build and write each named table, several Spark jobs at a time."""
    def run(name):
        return name, write_table(plans[name](), f"{path}/{name}", partition_by)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(run, plans))


def open_build(spark: SparkSession, path: str, params: WarehouseParams | None = None) -> Warehouse:
    """Open a written build folder."""
    tables = {name: spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{path}/{name}")
              for name in TABLES}
    tables["fact_orders"] = tables["fact_orders"].select(facts.FACT_ORDER_COLUMNS)
    tables["fact_payments"] = tables["fact_payments"].select(facts.FACT_PAYMENT_COLUMNS)
    return Warehouse(tables, path, params or WarehouseParams())


def open_published(spark: SparkSession, builds_root: str) -> Warehouse:
    """Open the newest published build under ``builds_root``."""
    path = latest_published(spark, builds_root)
    if path is None:
        raise FileNotFoundError(f"no published warehouse build under {builds_root}")
    return open_build(spark, path)


def new_build_path(builds_root: str) -> str:
    """A fresh build folder name that sorts after every earlier one."""
    return f"{builds_root.rstrip('/')}/build-{time.time_ns():020d}"


def publish(spark: SparkSession, wh: Warehouse) -> None:
    mark_published(spark, wh.path)


_SESSION_BUILDS: dict[tuple[str, str], Warehouse] = {}
_SESSION_LOCK = threading.Lock()


def _source_key(root: str) -> str:
    return root if "://" in root else os.path.abspath(root)


def warehouse_for(spark: SparkSession, source_root: str,
                  params: WarehouseParams | None = None) -> Warehouse:
    """The warehouse of the raw sources under ``source_root``.

    Each table is built when an analysis first needs it, once per Spark
    application and source folder, so an analysis only reads the sources it
    depends on. The tables are written in the shared checkpoint folder.
    """
    params = params or WarehouseParams()
    key = (spark.sparkContext.applicationId, _source_key(source_root) + repr(params))
    with _SESSION_LOCK:
        wh = _SESSION_BUILDS.get(key)
        if wh is None:
            path = scratch_path(spark, "warehouse")
            wh = Warehouse(TablesOnDemand(spark, load_staging(spark, source_root), path, params), path, params)
            _SESSION_BUILDS[key] = wh
    return wh


SALES_ITEM_COLUMNS = [
    "order_item_key", "order_id", "order_item_id", "purchase_date_key", "customer_key",
    "product_key", "seller_key", "price", "shipping_cost", "total_order_value",
    "purchase_timestamp", "delivered_timestamp", "delivery_days_actual",
    "delivery_days_estimated", "delivery_delay_days", "is_late_delivery", "review_score",
    "order_status_raw",
    "customer_unique_id", "customer_zip_code", "customer_city", "customer_state",
    "product_id", "category_name_en", "seller_id", "seller_city", "seller_state",
]


def sales_items(wh: Warehouse) -> DataFrame:
    """The order-item fact joined to its customer, product and seller attributes.

    This is the star join every analysis starts from. Each session writes its
    own copy once and then reads it with column pruning,
    so each analysis scans only the columns it uses instead of repeating the
    joins.
    """
    if wh.path is None:
        return _sales_items_plan(wh)
    return wh.derived("sales_items", lambda: write_table(
        _sales_items_plan(wh), scratch_path(wh.fact_orders.sparkSession, "sales-items")))


def _sales_items_plan(wh: Warehouse) -> DataFrame:
    customers = with_packed_ids(wh.dim_customer.select(
        "customer_key", "customer_unique_id", "customer_zip_code", "customer_city",
        "customer_state"), "customer_unique_id")
    products = wh.dim_product.select("product_key", "product_id", "category_name_en")
    sellers = wh.dim_seller.select("seller_key", "seller_id", "seller_city", "seller_state")
    # Long ids are packed, and columns that follow from others are added after the joins, which then shuffle narrower rows.
    derived = {**facts.lifecycle_measures(), "total_order_value": facts.order_value()}
    joined = (with_packed_ids(wh.fact_orders.drop(*derived), "order_id")
              .join(customers, "customer_key")
              .join(products, "product_key")
              .join(sellers, "seller_key"))
    return (with_unpacked_ids(joined, "order_id", "customer_unique_id")
            .withColumns(derived)
            .select(SALES_ITEM_COLUMNS))


def delivered_items(wh: Warehouse) -> DataFrame:
    """Sales items of orders whose status is exactly 'delivered'."""
    return sales_items(wh).where(F.col("order_status_raw") == "delivered")


def calendar_months(wh: Warehouse) -> DataFrame:
    """Calendar attributes by date key, small enough to broadcast.

    The calendar has one row per day between two fixed parameters, so its size
    is known before any data is read.
    """
    return F.broadcast(wh.dim_date.select(
        F.col("date_key").alias("purchase_date_key"), "year", "quarter", "month", "month_name"))
