"""Words of unhappy reviews against a plain Python count."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from martlens.plans.complaints import complaint_terms

REVIEWS = "order_id string, review_id string, review_score int, review_comment_message string"


def _words(message: str) -> set[str]:
    text = "".join(c for c in unicodedata.normalize("NFKD", message) if unicodedata.category(c)[0] != "M").lower()
    return set("".join(c if c.isalpha() else " " for c in text).split())


def _expected(reviews, items, products, least) -> dict:
    per_category = defaultdict(set)
    for order, *review in reviews:
        if None not in review[1:]:
            for category in {c for o, p in items if o == order and o for q, c in products if q == p and c}:
                per_category[category].add(tuple(review))
    out = {}
    for category, own in per_category.items():
        totals = Counter(score <= 2 for _, score, _ in own)
        seen = Counter((word, score <= 2) for _, score, message in own for word in _words(message))
        for word in {w for w, _ in seen}:
            low, other = seen[word, True], seen[word, False]
            if low + other >= least:
                excess = 100 * (Fraction(low, totals[True]) - Fraction(other, totals[False])) if len(totals) == 2 else None
                out[category, word] = (totals[True], totals[False], low, other, excess)
    return out


def test_words_equal_plain_python(spark):
    """Made-up reviews with accents, special letters, repeats and missing values."""
    rng = random.Random(1)
    vocabulary = ["Não", "NAO", "não", "chegou", "ﬁm", "x²y", "bom!", "produto,veio", "123", "à-toa", "Ótimo", "ꟲ"]
    reviews = [(f"o{rng.randrange(60)}", f"r{rng.randrange(80)}", rng.choice([1, 2, 3, 5, None]),
                rng.choice([None, "", " ".join(rng.choices(vocabulary, k=rng.randint(1, 6)))])) for _ in range(400)]
    reviews += reviews[:50] + [(None, "r", 1, "chegou"), ("o1", None, 1, "chegou"), ("only", "r", 1, "chegou")]
    products = [("p1", "toys"), ("p1", "toys"), ("p2", "home"), ("p3", None), ("p4", "garden")]
    items = [(f"o{k}", f"p{rng.randint(1, 3)}") for k in range(60) for _ in range(2)] + [(None, "p1"), ("o1", None), ("only", "p4")]
    got = complaint_terms(spark.createDataFrame(reviews, REVIEWS), spark.createDataFrame(items, "order_id string, product_id string"),
                          spark.createDataFrame(products, "product_id string, category_name_en string"), least=1).collect()
    want = _expected(reviews, items, products, 1)
    assert len(got) == len(want)
    for r in got:
        *counts, excess = want[r["category"], r["word"]]
        assert [r["low_reviews"], r["other_reviews"], r["low_with_word"], r["other_with_word"]] == counts
        assert r["excess_points"] == (None if excess is None else pytest.approx(float(excess), abs=0.00501))
    assert want["garden", "chegou"] == (1, 0, 1, 0, None)


def test_example_and_rare_words(spark):
    """3 of 10 low and 8 of 40 other reviews hold the word; made up."""
    reviews = [("o", f"r{k}", 1 if k < 10 else 4, "quebrado" if k < 3 or k >= 42 else "sim") for k in range(50)]
    reviews += [("o", "r0", 1, "quebrado")]
    got = complaint_terms(spark.createDataFrame(reviews, REVIEWS), spark.createDataFrame([("o", "p")], "order_id string, product_id string"),
                          spark.createDataFrame([("p", "toys")], "product_id string, category_name_en string"))
    assert {r["word"]: r["excess_points"] for r in got.collect()} == {"quebrado": 10.0, "sim": -10.0}
    assert got.where("word = 'quebrado'").first()["other_with_word"] == 8
