"""Ranked search of documents by the words of query items (BM25 in integers).

The corpus is indexed once, in shards of posting lists. Within a shard an item's best
documents are found interval by interval: a range-maximum table over the posting lists
gives each term's highest impact in any range of documents, their sum bounds every
score in the range, and the range with the highest bound is split at its document of
maximum impact. Ranges that cannot reach the item's k-th score are never opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bytetext import PUNCTUATION, Words, slices, text_bytes
from .scratch import materialize

# (item, term) pairs searched at a time; more items are searched in blocks, one after another.
BLOCK_TERMS = 1_000_000
# Postings of a shard, as far as whole slices of text allow.
SHARD_POSTINGS = 1 << 19
# Ranges split at a time.
_WIDTH = 128
_FILTER_BITS = 20
_NULL_ID = np.iinfo(np.int64).max
_SHARD = ("n_docs bigint, n_terms bigint, doc_ids binary, sizes binary, "
          "terms binary, ends binary, places binary, counts binary")


def item_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """item_id and the hash of each of its terms, once each."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(pc.ascii_lower(batch.column(1)))
            for first, last in slices(offsets):
                words = Words(data, offsets, first, last, PUNCTUATION)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(words.row)), pa.array(words.hashes().astype(np.int64))],
                    names=["item_id", "term"])

    return items.select(F.col(id_col).cast("bigint").alias("item_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(hashed, "item_id bigint, term bigint").distinct()


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shards of posting lists for the ``terms`` column and, through a filter of fixed size,
    a few others. Every shard also holds the length of each of its documents."""
    spread = F.shiftrightunsigned("term", 64 - _FILTER_BITS)
    places = terms.select(spread.alias("place")).distinct().toArrow()["place"].to_numpy()
    asked = np.zeros(1 << _FILTER_BITS, bool)
    asked[places] = True
    shared = docs.sparkSession.sparkContext.broadcast(asked)

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in batches:
            ids = pc.fill_null(batch.column(0), int(_NULL_ID)).to_numpy(zero_copy_only=False)
            offsets, data = text_bytes(pc.ascii_lower(batch.column(1)))
            for first, last in slices(offsets):
                shard.add(ids, Words(data, offsets, first, last, PUNCTUATION), first, last, shared.value)
                if shard.postings >= SHARD_POSTINGS:
                    yield shard.batch()
                    shard = _Shard()
        if shard.ids:
            yield shard.batch()

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return materialize(texts.mapInArrow(posted, _SHARD), "term-index")


class _Shard:
    """Postings gathered from slices of text."""

    def __init__(self):
        self.ids, self.sizes, self.terms, self.rows, self.counts = [], [], [], [], []
        self.documents = self.postings = 0

    def add(self, ids: np.ndarray, words: Words, first: int, last: int, asked: np.ndarray) -> None:
        sizes = np.bincount(words.row - first, minlength=last - first)
        holding = np.flatnonzero(sizes)
        if not len(holding):
            return
        hashes = words.hashes()
        wanted = asked[hashes >> np.uint64(64 - _FILTER_BITS)]
        rows, hashes = words.row[wanted] - first, hashes[wanted]
        order = np.lexsort((rows, hashes))
        rows, hashes = rows[order], hashes[order]
        new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(hashes, prepend=~hashes[:1]) != 0))
        number = np.cumsum(sizes > 0) - 1 + self.documents
        self.ids.append(ids[first:last][holding])
        self.sizes.append(sizes[holding])
        self.terms.append(hashes[new])
        self.rows.append(number[rows[new]])
        self.counts.append(np.diff(new, append=len(rows)))
        self.documents += len(holding)
        self.postings += len(new)

    def batch(self) -> pa.RecordBatch:
        """One row, with documents by id and postings by term and document."""
        ids, sizes = np.concatenate(self.ids), np.concatenate(self.sizes)
        terms, rows, counts = (np.concatenate(x) for x in (self.terms, self.rows, self.counts))
        by_id = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[by_id] = np.arange(len(ids))
        order = np.lexsort((place[rows], terms))
        terms = terms[order]
        ends = np.flatnonzero(np.diff(terms, append=~terms[-1:]) != 0) + 1
        columns = [ids[by_id], sizes[by_id], terms[ends - 1], ends,
                   place[rows][order].astype(np.uint32), counts[order].astype(np.uint32)]
        return pa.RecordBatch.from_arrays(
            [pa.array([len(ids)]), pa.array([int(sizes.sum())]), *[pa.array([c.tobytes()], pa.binary()) for c in columns]],
            names=["n_docs", "n_terms", "doc_ids", "sizes", "terms", "ends", "places", "counts"])


def _document_counts(index: DataFrame) -> DataFrame:
    """In how many documents each term of the index stands."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, ends in zip(*[column.to_pylist() for column in batch.columns]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(terms, np.int64)), pa.array(np.diff(np.frombuffer(ends, np.int64), prepend=0))],
                    names=["term", "docs"])

    return index.select("terms", "ends").mapInArrow(counted, "term bigint, docs bigint") \
        .groupBy("term").agg(F.sum("docs").alias("docs"))


@dataclass
class _Block:
    """Items as ranges of ``terms``, which are places in ``hashes``; ``weights`` belong to the hashes."""

    items: list[int | None]
    bounds: np.ndarray
    terms: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    documents: int
    length: int


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are
    ignored. Terms are runs of letters and digits, with every character outside ASCII
    counted as a letter and only A-Z lower-cased. An item's terms count once each; rows
    with the same item_id are one item with the terms of all. Repeated documents are each
    ranked. Equal scores go by ascending doc_id, null ids last. Null and empty texts have
    no terms, and an item without a term found anywhere has no rows. Terms are told apart
    by 64-bit hashes.

    The index is a written table; items are searched against all its shards in blocks of
    bounded size, one after another, and only ``k`` documents per item leave a shard.
    """
    spark = docs.sparkSession
    terms = materialize(item_terms(items), "item-terms")
    index = build_index(docs, terms)
    pairs, (documents, length) = terms.count(), index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    weighed = materialize(terms.join(_document_counts(index), "term"), "item-term-counts")
    blocks = 1 + pairs // BLOCK_TERMS
    found = []
    for number in range(blocks):
        own = weighed.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).orderBy("item_id").toArrow()
        if len(own):
            shared = spark.sparkContext.broadcast(_block(own, documents, length))
            found.append(materialize(_searched(index, shared, k), "ranked-documents"))
            shared.destroy()
    best = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for part in found:
        best = best.unionByName(part)
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")


def _block(pairs: pa.Table, documents: int, length: int) -> _Block:
    hashes, first, terms = np.unique(pairs["term"].to_numpy().astype(np.uint64), return_index=True, return_inverse=True)
    counts = pairs["docs"].to_numpy()[first].tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in counts]
    ids = pc.fill_null(pairs["item_id"], int(_NULL_ID)).to_numpy()
    starts = np.flatnonzero(np.diff(ids, prepend=~ids[:1]) != 0)
    items = [None if i == _NULL_ID else i for i in ids[starts].tolist()]
    return _Block(items, np.append(starts, len(ids)), terms, hashes, np.array(weights, np.int64), documents, length)


def _searched(index: DataFrame, shared, k: int) -> DataFrame:
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            for row in range(len(batch)):
                shard = _Postings({name: batch.column(name)[row].as_buffer() for name in
                                   ("doc_ids", "sizes", "terms", "ends", "places", "counts")}, block)
                items, ids, scores = [], [], []
                for item, low, high in zip(block.items, block.bounds[:-1], block.bounds[1:]):
                    found, score = shard.best(block.terms[low:high], k)
                    items += [item] * len(found)
                    ids.append(shard.ids[found])
                    scores.append(score)
                own = np.concatenate(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items, pa.int64()), pa.array(own, mask=own == _NULL_ID), pa.array(np.concatenate(scores))],
                    names=["item_id", "doc_id", "score"])

    return index.drop("n_docs", "n_terms").mapInArrow(searched, "item_id bigint, doc_id bigint, score bigint")


class _Postings:
    """One shard's posting lists of a block's terms, with the range-maximum table over their impacts."""

    def __init__(self, shard: dict[str, pa.Buffer], block: _Block):
        terms, ends = np.frombuffer(shard["terms"], np.uint64), np.frombuffer(shard["ends"], np.int64)
        self.ids, sizes = np.frombuffer(shard["doc_ids"], np.int64), np.frombuffer(shard["sizes"], np.int64)
        at = np.minimum(np.searchsorted(terms, block.hashes), len(terms) - 1) if len(terms) else None
        here = terms[at] == block.hashes if len(terms) else np.zeros(len(block.hashes), bool)
        lengths = np.zeros(len(block.hashes), np.int64)
        if here.any():
            lengths[here] = np.diff(ends, prepend=0)[at[here]]
        # The lists of the block's terms, one behind the other.
        self.end = np.cumsum(lengths)
        self.start = self.end - lengths
        size = int(lengths.sum())
        term = np.repeat(np.arange(len(lengths)), lengths)
        first = np.zeros(len(lengths), np.int64)
        if size:
            first[here] = (ends - np.diff(ends, prepend=0))[at[here]]
        source = np.arange(size) - self.start[term] + first[term]
        self.place = np.frombuffer(shard["places"], np.uint32)[source].astype(np.int64)
        counts = np.frombuffer(shard["counts"], np.uint32)[source].astype(np.int64)
        scale = 10 + 90 * sizes * block.documents // block.length
        self.impact = block.weights[term] * (1_000_000_000 * counts // (1000 * counts + 8 * scale[self.place]))
        self.key = term * len(self.ids) + self.place
        # Row n holds the place of the highest impact among the 2**n postings from each on.
        self.levels = np.empty((int(lengths.max(initial=1)).bit_length(), size), np.int32)
        self.levels[0] = np.arange(size)
        for n in range(1, len(self.levels)):
            last, step = self.levels[n - 1], 1 << n - 1
            self.levels[n] = last
            near, far = last[:-step], last[step:]
            self.levels[n, :-step] = np.where(self.impact[near] >= self.impact[far], near, far)

    def highest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place of the highest impact in each range of postings; -1 for an empty one."""
        found = np.full(low.shape, -1, np.int64)
        some = high > low
        low, high = low[some], high[some]
        level = np.frexp(high - low)[1] - 1
        left, right = self.levels[level, low], self.levels[level, high - (1 << level)]
        found[some] = np.where(self.impact[left] >= self.impact[right], left, right)
        return found

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (as places in the shard) and scores of the ``k`` best, highest first."""
        terms = terms[self.end[terms] > self.start[terms]]
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        ranges = self._ranges(self.start[terms][None], self.end[terms][None], np.zeros(1, np.int64)) if len(terms) else None
        while ranges is not None and len(ranges[0]):
            bound, split, first, low, high = ranges
            if len(scores) == k:
                hopeful = (bound > scores[-1]) | ((bound == scores[-1]) & (first < found[-1]))
                bound, split, first, low, high = (x[hopeful] for x in ranges)
                if not len(bound):
                    break
            taken = np.zeros(len(bound), bool)
            taken[np.argpartition(-bound, _WIDTH)[:_WIDTH] if len(bound) > _WIDTH else slice(None)] = True
            document = split[taken]
            # Where each list would hold the document, and whether it does.
            wanted = terms * len(self.ids) + document[:, None]
            at = np.clip(np.searchsorted(self.key, wanted), low[taken], high[taken])
            held = (at < high[taken]) & (self.key[np.minimum(at, len(self.key) - 1)] == wanted)
            score = np.where(held, self.impact[np.minimum(at, len(self.key) - 1)], 0).sum(axis=1)
            found, scores = np.concatenate([found, document]), np.concatenate([scores, score])
            order = np.lexsort((found, -scores))[:k]
            found, scores = found[order], scores[order]
            left = self._ranges(low[taken], at, first[taken])
            right = self._ranges(at + held, high[taken], document + 1)
            rest = [x[~taken] for x in (bound, split, first, low, high)]
            ranges = tuple(np.concatenate(x) for x in zip(rest, left, right))
        some = scores > 0
        return found[some], scores[some]

    def _ranges(self, low: np.ndarray, high: np.ndarray, first: np.ndarray):
        """Bound, document of maximum impact, first document and posting ranges of the ranges that hold any."""
        place = self.highest(low, high)
        impact = np.where(place >= 0, self.impact[place], -1)
        bound = np.where(impact > 0, impact, 0).sum(axis=1)
        split = self.place[place[np.arange(len(place)), impact.argmax(axis=1)]] if len(place) else first
        some = bound > 0
        return bound[some], split[some], first[some], low[some], high[some]
