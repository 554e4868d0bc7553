"""Reviews as a stream: each order's latest review score.

The chosen review of an order has the greatest creation date, an undated
review counting as newest; ties go to the lowest review id, then the lowest
score. This is the minimum of one struct (``review_rank``), so the state store
keeps a single row per order and the result is independent of arrival order,
batch boundaries, repeats and late rows. The final table equals the batch
``latest_review`` over the whole review table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.exprs import TS_FORMAT
from ..sources.staging import stage
from . import changelog

OUTPUT_DDL = "order_id string, review_score int"


def review_rank() -> Column:
    """Struct whose minimum is an order's chosen review."""
    created = F.unix_timestamp(F.col("review_creation_date"), TS_FORMAT)
    return F.struct(
        F.col("review_creation_date").isNotNull().alias("_dated"),
        (-created).alias("_newest_first"),
        F.col("review_id"),
        F.col("review_score").isNull().alias("_no_score"),
        F.col("review_score"))


def _chosen(df: DataFrame) -> DataFrame:
    return df.where(F.col("order_id").isNotNull()) \
        .groupBy("order_id").agg(F.min(review_rank()).alias("_r"))


def _flatten(df: DataFrame) -> DataFrame:
    return df.select("order_id", F.col("_r.review_score").alias("review_score"))


def reviews_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The upserted table: one latest review score per order."""
    log = changelog.read_log(spark, table_root, StructType.fromDDL(OUTPUT_DDL))
    return changelog.latest_batch_per_key(log, ["order_id"]).select("order_id", "review_score")


def start_review_latest(spark: SparkSession, source_root: str, work_root: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    table_root = f"{work_root}/table"
    chosen = _chosen(stage(changelog.raw_stream(spark, source_root, "raw_reviews",
                                                max_files_per_trigger)))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(_flatten(batch), table_root, batch_id)

    writer = (chosen.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", f"{work_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_review_latest(spark: SparkSession, source_root: str, work_root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the review stream over everything available and return the latest score per order."""
    query = start_review_latest(spark, source_root, work_root, max_files_per_trigger)
    query.awaitTermination()
    return reviews_table(spark, f"{work_root}/table")
