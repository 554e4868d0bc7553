"""Words of Arrow text columns and rolling hashes over them, computed with numpy.

Texts are handled as UTF-8 bytes, many documents at a time. A word's hash is a
polynomial over its bytes and a window's hash is a polynomial over the hashes of
its words (Rabin-Karp), both taken from prefix sums modulo 2**64, so the cost
does not depend on the window length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts hashed at a time; numpy needs about 40 bytes of memory per byte here.
SLICE_BYTES = 4 << 20
# Where whole rows pass through Python or a slice has nothing to gain from more text.
SMALL_SLICE_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_tables: dict[int, np.ndarray] = {}


def byte_class(members: bytes) -> np.ndarray:
    """A lookup table over byte values that is true for ``members``."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


WHITESPACE = byte_class(b" \t\n\v\f\r")
# Everything in ASCII but letters and digits; other scripts count as letters.
PUNCTUATION = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and bytes of a text column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    own = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return own, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes; a longer text has a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


class Words:
    """The words of rows ``first`` to ``last``: byte ranges ``start``:``end`` and the ``row`` of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int, last: int,
                 separators: np.ndarray = WHITESPACE):
        self.low = int(offsets[first])
        self.data = data[self.low:int(offsets[last])]
        bounds = offsets[first:last + 1] - self.low
        inside = ~separators[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        inner = bounds[(bounds > 0) & (bounds < len(inside))]
        before[inner], after[inner - 1] = False, False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.row = np.searchsorted(bounds, self.start, "right") - 1 + first

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.start, self.end)

    def windows(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``size`` words of one row."""
        hashes = self.hashes() if hashes is None else hashes
        count = len(hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        sums = _prefix_sums(hashes, _WORD_BASE)
        found = (sums[size:] - sums[:-size]) * _powers(_inverse(_WORD_BASE), len(sums))[:count]
        first = np.flatnonzero(self.row[size - 1:] == self.row[:count])
        return mixed(found[first]), first


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range ``start``:``end`` of ``data``."""
    if not len(start):
        return np.zeros(0, np.uint64)
    sums = _prefix_sums(data.astype(np.uint64) + np.uint64(1), _BYTE_BASE)
    return mixed((sums[end] - sums[start]) * _powers(_inverse(_BYTE_BASE), len(sums))[start])


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash of each pair of 64-bit values."""
    return mixed(mixed(left.astype(np.uint64)) + right)


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    table = _tables.get(base)
    if table is None or len(table) < count:
        factors = np.full(max(count, SMALL_SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        table = np.cumprod(factors, dtype=np.uint64)
        if count <= SLICE_BYTES + 1:
            _tables[base] = table
    return table


def _prefix_sums(values: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values))[:len(values)], out=sums[1:])
    return sums


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
