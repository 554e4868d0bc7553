"""Global ranking without a single-task window.

``row_number()`` or ``ntile()`` over a window with no ``partitionBy`` sends
every row to one task. The operators here give the same answers from a
distributed sort instead:

1. sort the rows by the requested order (a range-partitioned shuffle; a hot
   value of the leading column is spread over several partitions by the
   tie-breaking columns) and tag each row with ``monotonically_increasing_id``,
   which encodes the partition index and the row's index inside it;
2. write the tagged rows as a Parquet table in the shared checkpoint folder,
   which fixes the sampled range bounds (a recomputation could otherwise
   sample different ones) and cuts the lineage;
3. count rows per partition (one small row per partition), turn the counts
   into offsets, and broadcast-join them back: position = offset + index.

The tile of a zero-based position i among n rows and k tiles follows the SQL
``NTILE`` rule (sizes differ by at most one, larger tiles first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.sinks import write_table

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _positions_of_written(fixed: DataFrame, pos_col: str, total_col: str | None = None) -> DataFrame:
    """Turn the ``_mid`` tags of a written table into zero-based positions.

    The counts come from the same files as the rows, so both always see the
    same partitions.
    """
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = fixed.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # The counts table has one row per written partition, so a window over it is small.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    joined = fixed.join(F.broadcast(offsets), pid == F.col("_pid"))
    local = F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    out = joined.withColumn(pos_col, (F.col("_off") + local).cast("bigint"))
    if total_col:
        out = out.withColumn(total_col, F.col("_total").cast("bigint"))
    return out.drop("_mid", "_pid", "_off", "_total")


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "position",
                     total_col: str | None = None) -> DataFrame:
    """Add the zero-based position of each row in ``order`` (and optionally the row total).

    ``order`` should be a total order (end it with unique columns) when the
    positions must be reproducible; rows equal in every order column get
    distinct but interchangeable positions.
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    fixed = write_table(tagged, scratch_path(df.sparkSession, "ranked"))
    return _positions_of_written(fixed, pos_col, total_col)


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """SQL NTILE bucket (1..tiles) of a zero-based position among ``total`` rows."""
    q = F.floor(total / tiles)
    m = total - q * tiles
    big = m * (q + 1)
    first = F.floor(position / (q + 1)) + 1
    rest = m + F.floor((position - big) / F.when(q > 0, q)) + 1
    return F.when(position < big, first).otherwise(rest).cast("int")


def with_ntile(df: DataFrame, order: Sequence[Column], tiles: int, out_col: str) -> DataFrame:
    """Add ``out_col`` = NTILE(tiles) over ``order``, computed without a single-task window."""
    ranked = global_positions(df, order, "_position", "_count")
    return ranked.withColumn(out_col, tile_of(F.col("_position"), F.col("_count"), tiles)) \
        .drop("_position", "_count")


def with_row_number(df: DataFrame, order: Sequence[Column], out_col: str) -> DataFrame:
    """Add ``out_col`` = ROW_NUMBER() over ``order`` (1-based), without a single-task window."""
    ranked = global_positions(df, order, "_position")
    return ranked.withColumn(out_col, F.col("_position") + 1).drop("_position")


def source_row_ids(df: DataFrame, col: str) -> DataFrame:
    """Tag each row of a freshly scanned table with an id unique within that table.

    The id encodes the scan partition and the row's place in it, so the same
    input files read with the same settings get the same ids again. It tells
    exact copies of a row apart, which lets key assignment spread them.
    """
    return df.withColumn(col, F.monotonically_increasing_id())


def dense_keys(df: DataFrame, key_col: str, identity: Sequence[str]) -> DataFrame:
    """Surrogate keys 1..n that a rebuild from the same input reproduces.

    ``identity`` names columns that together are unique per row (a natural
    key, or source row ids carried through joins). Rows are hash-partitioned
    on them (exact copies of a row differ in their source ids and spread over
    all partitions instead of piling into one), sorted inside each partition
    and numbered locally. The numbered rows are written once; the offsets are
    counted from the written files, so the rows are never computed twice and
    every row meets the count of its own partition.
    """
    return keys_in_place(df.repartition(*[F.col(c) for c in identity]), key_col, identity)


def keys_in_place(df: DataFrame, key_col: str, identity: Sequence[str]) -> DataFrame:
    """Surrogate keys 1..n like :func:`dense_keys`, numbered in the partitions that the rows are in.

    This saves a shuffle of whole rows. It fits an ``identity`` of source row ids, which
    follow the layout of the input files anyway.
    """
    order = [F.col(c).asc_nulls_last() for c in identity]
    tagged = df.sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    fixed = write_table(tagged, scratch_path(df.sparkSession, "keyed"))
    keyed = _positions_of_written(fixed, "_position")
    return keyed.withColumn(key_col, F.col("_position") + 1).select([key_col] + df.columns)
