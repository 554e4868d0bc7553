"""Compression of vectors into short codes (product quantization).

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of its position's codebook. The nearest entry is found by Orchard's
search: every entry has the list of all entries by distance from it; a part walks the
list of the best entry so far, jumps to the list of a better one, skips entries it has
met, and stops where the list goes beyond twice its distance, as by the triangle
inequality nothing behind that can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors searched at a time.
_SLICE = 4096


@dataclass
class Codebooks:
    """``entries`` has the shape (parts, entries, components) and holds integers."""

    entries: np.ndarray

    def __post_init__(self):
        apart = ((self.entries[:, :, None] - self.entries[:, None]) ** 2).sum(axis=3)
        self.order = np.argsort(apart, axis=2, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=2)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance for every part of every vector; ties go to the lower entry."""
        parts, size, width = self.entries.shape
        wanted = vectors.reshape(-1, width)
        entries, order, apart = (a.reshape(parts * size, -1) for a in (self.entries, self.order, self.apart))
        base = np.tile(np.arange(parts) * size, len(vectors))
        best = np.zeros(len(wanted), np.int64)
        distance = ((wanted - entries[base]) ** 2).sum(axis=1)
        met = np.zeros((len(wanted), size), bool)
        met[:, 0] = True
        step = np.zeros(len(wanted), np.int64)
        walking = np.arange(len(wanted) if size > 1 else 0)
        while len(walking):
            near = order[base[walking] + best[walking], step[walking]]
            step[walking] += 1
            new = ~met[walking, near]
            rows, near = walking[new], near[new]
            met[rows, near] = True
            found = ((wanted[rows] - entries[base[rows] + near]) ** 2).sum(axis=1)
            better = (found < distance[rows]) | ((found == distance[rows]) & (near < best[rows]))
            rows = rows[better]
            best[rows], distance[rows], step[rows] = near[better], found[better], 0
            walking = walking[step[walking] < size]
            walking = walking[apart[base[walking] + best[walking], step[walking]] <= 4 * distance[walking]]
        return best.reshape(-1, parts), distance.reshape(-1, parts)


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks learned from all ``vectors`` (vec_id, and ``vector``: an array of integers).

    A position's codebook starts as that part of the ``entries`` vectors with the smallest
    ids (ties: smallest vector; null ids last). Every round assigns all parts to their
    nearest entries and moves each entry to the rounded-down mean of its parts; one
    without parts stays. Only sums per entry leave the tasks. Fewer vectors give fewer
    entries, none gives None. Vectors shorter than the longest, or than a multiple of
    ``parts``, count as followed by zeros. Components must stay below about a thousand
    million, so that squared distances fit 64 bits.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return None
    width = max(1, -(-longest // parts))
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toArrow()
    start = padded(first["vector"].combine_chunks(), parts * width).reshape(-1, parts, width)
    books = Codebooks(start.transpose(1, 0, 2).copy())
    for _ in range(rounds):
        books = Codebooks(_moved(vectors, books))
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """The entries after one round."""
    parts, size, width = books.entries.shape
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for own in _matrices(batches, parts * width):
            entry = (shared.value.nearest(own)[0] + np.arange(parts) * size).ravel()
            np.add.at(sums, entry, own.reshape(-1, width))
            counts += np.bincount(entry, minlength=parts * size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
            pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))],
            names=["entry", "place", "total", "parts"])

    totals = vectors.select("vector").mapInArrow(summed, "entry bigint, place bigint, total bigint, parts bigint") \
        .groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts")).toArrow()
    entries = books.entries.reshape(parts * size, width).copy()
    entry, place, total, count = (totals[c].to_numpy() for c in totals.column_names)
    entries[entry, place] = total // count
    return entries.reshape(parts, size, width)


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """vec_id, ``code`` (one byte per part, the entry's number) and ``error`` (squared distances
    summed over the parts) of each row; repeated rows each have theirs. Up to 256 entries."""
    parts, _, width = books.entries.shape
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    @F.arrow_udf("struct<code:binary,error:bigint>")
    def encoded(rows: pa.Array) -> pa.Array:
        codes, errors = [], [np.zeros(0, np.int64)]
        for first in range(0, len(rows), _SLICE):
            found, distance = shared.value.nearest(padded(rows.slice(first, _SLICE), parts * width))
            codes += [code.tobytes() for code in found.astype(np.uint8)]
            errors.append(distance.sum(axis=1))
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(np.concatenate(errors))],
                                          names=["code", "error"])

    others = [c for c in vectors.columns if c not in ("vector", "code", "error")]
    return vectors.select(*others, encoded("vector").alias("found")).select(*others, "found.code", "found.error")


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for first in range(0, len(batch), _SLICE):
            yield padded(batch.column(0).slice(first, _SLICE), width)


def padded(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of an integer matrix, with zeros behind the shorter ones."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out
