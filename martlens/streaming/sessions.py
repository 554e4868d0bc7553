"""User events as a stream: visits, and the purchases in them.

A visit is an unbroken run of one user's events, each at most ``GAP`` after the one
before. Events come in any order, and a late one may extend a visit or join two. Events
of one user in the same half hour always belong together, so each micro-batch is first
reduced to one summary per user and half hour, and a busy user is never a large group.
Summaries and visits merge the same way, so a batch's summaries are merged with the
users' visits so far, and only those users' visits are written anew.

Spark's state store remembers the rows seen, so repeats count once however late they
come. Each batch writes its own folder of visits with overwrite, and reads only earlier
folders, so a replayed batch gives the same table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.raw import table_path
from ..sources.sinks import write_table
from . import changelog

GAP = timedelta(minutes=30)
PURCHASE = "purchase"
SESSION_DDL = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, purchases bigint"
_COLUMNS = [part.split(" ")[0] for part in SESSION_DDL.split(", ")]


def half_hours(events: DataFrame) -> DataFrame:
    """Events (user_id, ts, event_type) as one visit per user and half hour."""
    minutes = int(GAP.total_seconds()) // 60
    slot = F.floor(F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts")) / minutes)
    return events.groupBy("user_id", slot.alias("slot")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events"),
        F.count_if(F.col("event_type") == PURCHASE).alias("purchases")).select(_COLUMNS)


def merged(visits: DataFrame) -> DataFrame:
    """Visits with all joined that are at most ``GAP`` apart. They may overlap."""
    by_time = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("session_start") - before > F.lit(GAP), F.lit(True))
    return visits.withColumn("new", new).withColumn("number", F.count_if("new").over(by_time)) \
        .groupBy("user_id", "number").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).select(_COLUMNS)


def sessions_table(spark: SparkSession, table_root: str, before_batch: int | None = None) -> DataFrame:
    """All visits as of the newest batch, or as of the one before ``before_batch``."""
    log = changelog.read_log(spark, table_root, StructType.fromDDL(SESSION_DDL))
    if before_batch is not None:
        log = log.where(F.col(changelog.BATCH_COLUMN) < before_batch)
    newest = log.groupBy("user_id").agg(F.max(changelog.BATCH_COLUMN).alias(changelog.BATCH_COLUMN))
    return log.join(newest, ["user_id", changelog.BATCH_COLUMN]).select(_COLUMNS)


def start_sessions(spark: SparkSession, source_root: str, work_root: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from ``source_root``'s events into ``work_root/table``.

    Events without a user or a time are left out. Starting again with the same
    ``work_root`` resumes after the last finished batch.
    """
    path = changelog.stream_path(source_root, "events")
    reader = spark.readStream.schema(spark.read.parquet(table_path(source_root, "events")).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(path).where("user_id is not null and ts is not null").dropDuplicates() \
        .select(F.col("user_id").cast("bigint"), F.col("ts").cast("timestamp_ntz"), "event_type")
    table_root = f"{work_root}/table"

    def correct(batch: DataFrame, batch_id: int) -> None:
        new = write_table(half_hours(batch), f"{work_root}/half-hours/{changelog.BATCH_COLUMN}={batch_id}")
        known = sessions_table(spark, table_root, batch_id).join(new.select("user_id").distinct(), "user_id", "left_semi")
        changelog.write_batch(merged(known.unionByName(new)), table_root, batch_id)

    writer = (events.writeStream.outputMode("append").foreachBatch(correct)
              .option("checkpointLocation", f"{work_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_sessions(spark: SparkSession, source_root: str, work_root: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available and return the table of visits."""
    start_sessions(spark, source_root, work_root, max_files_per_trigger).awaitTermination()
    return sessions_table(spark, f"{work_root}/table")
