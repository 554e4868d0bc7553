"""Vector codes against plain numpy over all distances."""

from __future__ import annotations

import numpy as np
import pytest

from martlens.llm.codes import Codebooks, encode_vectors, learn_codebooks

SCHEMA = "vec_id bigint, label int, code string, vector array<bigint>"


def _plain(vectors: np.ndarray, parts: int, size: int, rounds: int):
    own = vectors.reshape(len(vectors), parts, -1)
    books = own[:size].transpose(1, 0, 2).copy()

    def assigned():
        apart = ((own[:, :, None] - books[None]) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2)

    for _ in range(rounds):
        entry = assigned()[0]
        for part, k in np.ndindex(books.shape[:2]):
            mine = own[entry[:, part] == k, part]
            if len(mine):
                books[part, k] = mine.sum(axis=0) // len(mine)
    entry, apart = assigned()
    return books, entry, apart.sum(axis=1)


@pytest.mark.parametrize("spread", [2, 100])
def test_codes_equal_plain_numpy(spark, spread):
    """Components from -2 to 2 give many ties and equal entries; half the rows are copies of one."""
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (400, 12))
    vectors[200:] = vectors[7]
    df = spark.createDataFrame([(k, 1, "x", v.tolist()) for k, v in enumerate(vectors)], SCHEMA).repartition(5)
    learned = learn_codebooks(df, parts=4, entries=20, rounds=3)
    books, entry, error = _plain(vectors, 4, 20, 3)
    assert (learned.entries == books).all()
    rows = encode_vectors(df, learned).orderBy("vec_id").collect()
    assert [(list(r["code"]), r["error"]) for r in rows] == [(e.tolist(), d) for e, d in zip(entry, error)]


def test_the_search_finds_the_nearest_entry_without_walking_all_lists():
    rng = np.random.default_rng(0)
    books = Codebooks(rng.integers(-50, 50, (3, 64, 5)))
    vectors = rng.integers(-50, 50, (500, 15))
    entry, distance = books.nearest(vectors)
    apart = ((vectors.reshape(500, 3, 1, 5) - books.entries[None]) ** 2).sum(axis=3)
    assert (entry == apart.argmin(axis=2)).all() and (distance == apart.min(axis=2)).all()


def test_few_short_and_no_vectors(spark):
    df = spark.createDataFrame([(2, None, "", [5]), (1, None, "", [1, 2, 3]), (1, None, "", [1, 2, 3]), (None, 1, "", [])], SCHEMA)
    books = learn_codebooks(df, parts=2)
    assert books.entries.shape == (2, 4, 2)
    assert [r["error"] for r in encode_vectors(df, books).collect()] == [0, 0, 0, 0]
    assert learn_codebooks(df.where("false")) is None
