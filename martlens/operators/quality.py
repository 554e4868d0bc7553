"""Data quality profiles: table profiles, null counts, declared-rule violations, orphan keys.

Every check is one or two aggregations per table: a duplicate count shuffles
row hashes and then groups only candidate rows by all their columns (combined
map-side, so many copies of one row never meet in a single task as raw rows),
and orphan checks are anti-joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import as_double, pct, rnd
from ..session import scratch_path
from ..sources.sinks import write_table


def _null_cells(columns: Sequence[str]):
    """Number of NULL cells in the current row."""
    if not columns:
        return F.lit(0)
    total = None
    for c in columns:
        term = F.col(c).isNull().cast("int")
        total = term if total is None else total + term
    return total


def _hashes(cols):
    return [F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2")]


def _repeated_rows(df: DataFrame) -> DataFrame:
    """One row, duplicate_rows: the rows beyond the first of each group of equal rows.

    Only rows whose hash pair occurs more than once can be repeated. These pairs are written
    first: they are usually few, and Spark then knows their size and looks rows up in them
    in place, instead of shuffling whole rows to meet them.
    """
    hashes = _hashes([F.col(c) for c in df.columns])
    pairs = df.select(*hashes).groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_c")).where("_c > 1").select("_h1", "_h2")
    candidates = write_table(pairs, scratch_path(df.sparkSession, "repeated-hashes"))
    suspects = df.select("*", *hashes).join(candidates, ["_h1", "_h2"], "left_semi").drop("_h1", "_h2")
    groups = suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def table_profile(df: DataFrame, name: str, required_cols: Sequence[str] | None = None) -> DataFrame:
    """One row: rows, columns, repeated rows beyond the first, null cells as % of all
    cells (0 for an empty table), PASS/FAIL on required columns and the missing ones.

    Two hashes per row are shuffled to find candidates of repeated rows; these (usually few)
    are then grouped by all their columns, so a hash collision never counts as a repeat.
    """
    cols = df.columns
    required = list(required_cols or [])
    missing = [c for c in required if c not in cols]
    totals = df.agg(F.count(F.lit(1)).alias("row_count"),
                    F.coalesce(F.sum(_null_cells(cols)), F.lit(0)).cast("bigint").alias("_nulls"))
    merged = totals.crossJoin(_repeated_rows(df))
    cells = F.col("row_count") * F.lit(len(cols))
    return merged.select(
        F.lit(name).alias("table_name"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"),
        as_double(F.coalesce(rnd(pct(F.col("_nulls"), cells), 2), F.lit(0))).alias("null_pct"),
        F.lit("FAIL" if missing else "PASS").alias("status"),
        F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_columns"))


def null_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column: table_name, column_name, null_count, row_count."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)]))
    return counts.select(F.col("_rows"), pairs.alias("p")).select(
        F.lit(name).alias("table_name"), F.col("p.column_name").alias("column_name"),
        F.col("p.null_count").cast("bigint").alias("null_count"),
        F.col("_rows").cast("bigint").alias("row_count"))


@dataclass(frozen=True)
class Rule:
    """A declared rule: ``unique`` (columns), ``not_null`` (one column) or ``max_length`` (one column)."""

    rule: str
    table: str
    columns: tuple[str, ...]
    limit: int | None = None


def unique_violations(df: DataFrame, keys: Sequence[str]):
    """Rows beyond the first per group of equal keys with no NULL part."""
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    non_null = df.where(cond)
    g = non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    return g.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("violations"))


def check_rules(tables: dict[str, DataFrame], rules: Iterable[Rule]) -> DataFrame:
    """Violation count per rule, table and columns (zero counts included).

    Not-null and length rules of one table are evaluated in a single
    aggregation; each unique rule is one grouped count.
    """
    rules = list(rules)
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    for table, trules in by_table.items():
        df = tables[table]
        simple = [r for r in trules if r.rule in ("not_null", "max_length")]
        if simple:
            aggs = []
            for i, r in enumerate(simple):
                c = F.col(r.columns[0])
                cond = c.isNull() if r.rule == "not_null" else (c.isNotNull() & (F.char_length(c) > r.limit))
                aggs.append(F.count_if(cond).alias(f"_v{i}"))
            counts = df.agg(*aggs)
            rows = F.explode(F.array(*[
                F.struct(F.lit(r.rule).alias("rule"), F.lit(r.table).alias("table_name"),
                         F.lit(",".join(r.columns)).alias("columns"),
                         F.col(f"_v{i}").cast("bigint").alias("violations"))
                for i, r in enumerate(simple)]))
            parts.append(counts.select(rows.alias("r")).select("r.*"))
        for r in trules:
            if r.rule == "unique":
                parts.append(unique_violations(df, r.columns).select(
                    F.lit(r.rule).alias("rule"), F.lit(r.table).alias("table_name"),
                    F.lit(",".join(r.columns)).alias("columns"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_counts(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                  child_name: str, parent_name: str) -> DataFrame:
    """Child rows (and distinct values) whose non-null key matches no parent value."""
    keys = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    values = child.select(F.col(child_col).alias("_k")).where(F.col("_k").isNotNull())
    orphans = values.join(keys, "_k", "left_anti")
    return orphans.agg(
        F.count(F.lit(1)).alias("orphan_rows"),
        F.count_distinct("_k").alias("orphan_values")).select(
        F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
        F.col("orphan_rows").cast("bigint"), F.col("orphan_values").cast("bigint"))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
