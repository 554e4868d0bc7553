"""Exact top-k search by inner product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .sampling import lowest_hashed

BLOCK_VECTORS = 1024
# Candidate blocks in the memory of one task.
BLOCKS_PER_TASK = 16
# The first rotated components, whose products are summed before the bound is tested.
HEAD = 16
_BLOCK = "norm double, ids binary, vectors binary"


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, sample: int = 4096) -> DataFrame:
    """For each query its ``k`` highest inner products: query_id, rank, vec_id and score.

    Both tables have vec_id and embedding; other columns are ignored. A query is not
    compared with the row of its own id, ties go to the smaller id, and a query with
    fewer candidates has fewer rows. Rows with a null id or an unusable vector take no
    part; shorter vectors count as followed by zeros. Scores are sums of doubles, exact
    for integers.

    Vectors are packed into blocks by descending length and compared block by block
    with blocks of queries. All are rotated by the right singular vectors of ``sample``
    of them, so the first components hold most of a product; the Cauchy-Schwarz
    inequality bounds the rest. A vector whose bound is below a query's k-th score is
    left out, and a query is done when the next block's longest vector is too short.
    The rotation only steers this pruning.
    """
    rows, asked = (df.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
                   .where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))) for df in (vectors, queries))
    width = rows.unionByName(asked).agg(F.max(F.size("embedding"))).first()[0] or 1
    some = lowest_hashed(rows, "vec_id", sample).select("embedding").toArrow()
    known = _padded(some["embedding"].combine_chunks(), width)
    turn = np.linalg.svd(known, full_matrices=True)[2].T if 0 < width <= len(known) else np.eye(width)
    tasks = 1 + rows.count() // (BLOCK_VECTORS * BLOCKS_PER_TASK)
    query_blocks = 1 + asked.count() // BLOCK_VECTORS

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                own = _padded(part.column(1), width)
                yield pa.RecordBatch.from_arrays([
                    pa.array([float(np.linalg.norm(own, axis=1).max())]),
                    pa.array([part.column(0).to_numpy().tobytes()], pa.binary()),
                    pa.array([own.tobytes()], pa.binary())], names=["norm", "ids", "vectors"])

    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    blocks = rows.orderBy(F.desc(length), "vec_id").mapInArrow(packed, _BLOCK)
    every = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    blocks = blocks.withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(tasks)).cast("int")).withColumn("block", every)
    sought = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")) \
        .withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))

    def searched(queries: pa.Table, blocks: pa.Table) -> pa.Table:
        ids = queries["vec_id"].to_numpy()
        order = np.argsort(-blocks["norm"].to_numpy())
        own = ((np.frombuffer(blocks["ids"][i].as_py(), np.int64),
                np.frombuffer(blocks["vectors"][i].as_py()).reshape(-1, width)) for i in order.tolist())
        found, scores = _search(ids, _padded(queries["embedding"].combine_chunks(), width), own, turn, k)
        some = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(ids, some.sum(axis=1)), "vec_id": found[some], "score": scores[some]})

    best = sought.groupBy("block", "task").cogroup(blocks.groupBy("block", "task")) \
        .applyInArrow(searched, "query_id bigint, vec_id bigint, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _search(ids: np.ndarray, queries: np.ndarray, blocks, turn: np.ndarray, k: int):
    """Ids and scores (queries x k, best first, -inf where there is none) over blocks of descending length."""
    found = np.full((len(ids), k), np.iinfo(np.int64).max)
    scores = np.full((len(ids), k), -np.inf)
    turned = queries @ turn
    lengths = np.linalg.norm(queries, axis=1)
    rest = np.linalg.norm(turned[:, HEAD:], axis=1)
    for own, vectors in blocks:
        norms = np.linalg.norm(vectors, axis=1)
        # Rounding must not prune a tie.
        slack = 1e-9 * lengths * norms.max(initial=0) + 1e-9
        active = np.flatnonzero(lengths * norms.max(initial=0) + slack >= scores[:, -1])
        if not len(active):
            break
        moved = vectors @ turn
        bound = (turned[active, :HEAD] @ moved[:, :HEAD].T
                 + np.outer(rest[active], np.linalg.norm(moved[:, HEAD:], axis=1)) + slack[active, None])
        open_ = (bound >= scores[active, -1:]) & (ids[active, None] != own[None])
        asked, near = open_.any(axis=1), open_.any(axis=0)
        active, open_ = active[asked], open_[np.ix_(asked, near)]
        new = np.where(open_, queries[active] @ vectors[near].T, -np.inf)
        all_scores = np.concatenate([scores[active], new], axis=1)
        all_ids = np.concatenate([found[active], np.broadcast_to(own[near], new.shape)], axis=1)
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        scores[active] = np.take_along_axis(all_scores, best, axis=1)
        found[active] = np.take_along_axis(all_ids, best, axis=1)
    return found, scores


def _padded(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of a matrix, with zeros behind the shorter ones."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out
