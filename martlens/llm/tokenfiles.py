"""Corpora as flat files of token ids with 64-bit document offsets.

Every partition of the documents, in id order, becomes three files: ``ids`` (the
token ids of all its documents, unsigned 16- or 32-bit), ``offsets`` (unsigned
64-bit, where each document starts in it, and the end) and ``docs`` (their ids,
signed 64-bit). A small table lists the files with each partition's base, the
number of ids before it, which comes from the prefix sum of the partitions' sizes.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bytetext import SLICE_BYTES, SMALL_SLICE_BYTES, WHITESPACE, byte_class, range_hashes, slices, text_bytes
from .scratch import materialize

NULL_ID = np.iinfo(np.int64).min
# White space outside ASCII, which the tokenizer's split pattern joins with its neighbours.
_WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LETTER = byte_class(string.ascii_letters.encode())
_MARK = byte_class(string.punctuation.encode())
_CACHED_PIECES = 400_000
# Pieces encoded as one text.
_ROW_PIECES = 1000


class Encoder:
    """Encodes many texts with one byte-level tokenizer file.

    The tokenizer splits a text before any white space that follows a word and between
    a letter and a punctuation mark, so the parts between those places are encoded on
    their own, each different one once per slice of text, and the first ones are kept.
    New pieces are encoded as one text and told apart by the bytes that each id stands for.
    Texts with rare white space or special tokens, where this does not hold, are
    encoded whole.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = id_type(self.tokenizer.get_vocab_size())
        self.code = "H" if self.kind.itemsize == 2 else "I"
        self.end = array(self.code, [end_id]).tobytes()
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_WIDE_SPACE, *special])
        # A byte-level vocabulary writes every byte as one character.
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.id_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[int, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [array(self.code, e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encoded_pieces(self, text: bytes, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """The ids of each piece ``start``:``end``. Those from white space to a word's end keep
        their ids in a row of their like, so they need one call for many."""
        own = np.frombuffer(text, np.uint8)
        in_row = WHITESPACE[own[start]] & ~WHITESPACE[own[end - 1]]
        pieces = [text[a:b] for a, b in zip(start.tolist(), end.tolist())]
        joined, single = np.flatnonzero(in_row), np.flatnonzero(~in_row)
        out: list[bytes] = [b""] * len(pieces)
        for k, ids in zip(single.tolist(), self._encoded([pieces[k].decode() for k in single.tolist()])):
            out[k] = ids
        for first in range(0, len(joined), _ROW_PIECES):
            row = joined[first:first + _ROW_PIECES]
            ids = self._encoded([b"".join([pieces[k] for k in row.tolist()]).decode()])[0]
            covered = np.cumsum(self.id_bytes[np.frombuffer(ids, self.kind)])
            ends = (np.searchsorted(covered, np.cumsum(end[row] - start[row])) + 1) * self.kind.itemsize
            for k, a, b in zip(row.tolist(), [0, *ends.tolist()], ends.tolist()):
                out[k] = ids[a:b]
        return out

    def encode(self, texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[bytes]:
        """The ids of each text with the end id, as bytes of ``kind``."""
        whole = pc.fill_null(pc.match_substring_regex(texts, self.whole), False)
        offsets, data = text_bytes(pc.if_else(whole, pa.scalar("", texts.type), texts))
        whole = whole.to_pylist()
        for first, last in slices(offsets, slice_bytes):
            own = data[offsets[first]:offsets[last]]
            bounds = offsets[first:last + 1] - offsets[first]
            space = WHITESPACE[own]
            opens = np.zeros(len(own) + 1, bool)
            opens[1:-1] = (space[1:] & ~space[:-1]) | (_MARK[own[1:]] & _LETTER[own[:-1]])
            opens[bounds] = True
            start = np.flatnonzero(opens)
            keys, places, parts = np.unique(
                range_hashes(own, start[:-1], start[1:]), return_index=True, return_inverse=True)
            flat, begin, sizes = self._pieces(own.tobytes(), keys.tolist(), start[places], start[places + 1])
            sizes = sizes[parts]
            ends = np.concatenate(([0], np.cumsum(sizes)))
            ids = flat[np.repeat(begin[parts] - ends[:-1], sizes) + np.arange(ends[-1])]
            limits = ends[np.searchsorted(start, bounds)]
            for row, (a, b) in enumerate(zip(limits[:-1], limits[1:]), first):
                if whole[row]:
                    yield self._encoded([texts[row].as_py()])[0] + self.end
                else:
                    yield ids[a:b].tobytes() + self.end

    def _pieces(self, text: bytes, keys: list[int], start: np.ndarray, end: np.ndarray):
        """The ids of all pieces in one array, and where each piece begins in it and its size."""
        ids = list(map(self.known.get, keys))
        new = [k for k, known in enumerate(ids) if known is None]
        for k, own in zip(new, self._encoded_pieces(text, start[new], end[new])):
            ids[k] = own
            if len(self.known) < _CACHED_PIECES:
                self.known[keys[k]] = own
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.kind.itemsize
        return np.frombuffer(b"".join(ids), self.kind), np.cumsum(sizes) - sizes, sizes


@lru_cache(maxsize=2)
def _encoder(path: str, end_id: int) -> Encoder:
    return Encoder(path, end_id)


def id_type(vocabulary: int):
    """The smallest unsigned type, 16 or 32 bits, that holds every token id."""
    return np.dtype("<u2") if vocabulary <= 1 << 16 else np.dtype("<u4")


def token_counts(docs: DataFrame, tokenizer: str, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and n_tokens of each document: the number of ids that ``write_token_files``
    stores for it, its end id included."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, end_id)
        for batch in batches:
            sizes = [len(ids) // encoder.kind.itemsize for ids in encoder.encode(batch.column(1), SMALL_SLICE_BYTES)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(counted, "doc_id bigint, n_tokens bigint")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents by ascending id and return the table of files.

    ``folder`` must be one that all executors share; ``tokenizer`` is the path of a
    byte-level tokenizer file. A null text is empty and still gets its end id; null ids
    come first. Rows with the same id are documents of their own. Every
    attempt at a task writes files of its own name, and only those of the successful
    one are listed.
    """
    ordered = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                          F.col(text_col).cast("string").alias("text")).orderBy("doc_id", F.xxhash64("text"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, end_id)
        task = TaskContext.get()
        name = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}"
        store, path = _store(name)
        store.create_dir(os.path.dirname(path))
        ends, ids = [0], []
        with store.open_output_stream(f"{path}.ids") as out:
            for batch in batches:
                ids.append(pc.fill_null(batch.column(0), int(NULL_ID)).to_numpy(zero_copy_only=False))
                for encoded in encoder.encode(batch.column(1)):
                    out.write(encoded)
                    ends.append(ends[-1] + len(encoded) // encoder.kind.itemsize)
        with store.open_output_stream(f"{path}.offsets") as out:
            out.write(np.array(ends, "<u8").tobytes())
        with store.open_output_stream(f"{path}.docs") as out:
            out.write(np.concatenate([np.zeros(0, "<i8"), *ids]).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{
            "part": task.partitionId(), "file": name, "id_bytes": encoder.kind.itemsize,
            "n_docs": len(ends) - 1, "n_tokens": ends[-1]}])

    files = materialize(ordered.mapInArrow(
        written, "part bigint, file string, id_bytes bigint, n_docs bigint, n_tokens bigint"), "token-files")
    # One row per partition, so this window is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start (ids of all documents before it)
    and ids (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = _mapped(f"{row['file']}.ids", f"<u{row['id_bytes']}")
                offsets = _mapped(f"{row['file']}.offsets", "<u8").astype(np.int64)
                docs = _mapped(f"{row['file']}.docs", "<i8")
                for first, last in slices(offsets, 1 << 20):
                    own = pa.array(docs[first:last], mask=docs[first:last] == NULL_ID)
                    yield pa.RecordBatch.from_arrays([
                        own, pa.array(offsets[first:last] + row["base"]),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in
                                  zip(offsets[first:last], offsets[first + 1:last + 1])], pa.binary())],
                        names=["doc_id", "start", "ids"])

    spread = files.repartition(max(2, files.sparkSession.sparkContext.defaultParallelism * 2), "file")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def _mapped(uri: str, kind: str) -> np.ndarray:
    """The file as an array: memory-mapped from a mounted folder, read from an object store."""
    store, path = _store(uri)
    if not isinstance(store, fs.LocalFileSystem):
        with store.open_input_file(path) as file:
            return np.frombuffer(file.read(), kind)
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
