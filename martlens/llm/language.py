"""Language identification with one Bloom filter that holds every language.

The filter is bit-sliced: each slot is a bitmask with one bit per language, so
combining the slots of an n-gram returns all languages that contain it. A text's
score for a language is the share of its n-grams that carry the language's bit,
corrected for the hits that the filter's density alone would give.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .bytetext import PUNCTUATION, mixed, slices, text_bytes

NGRAM_BYTES = 5
PROBES = 3
# How often the filter may hold an n-gram that its fullest language lacks.
FALSE_RATE = 0.02
UNDETERMINED = "und"
_DIGITS = np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))
_NO_LETTER = PUNCTUATION | _DIGITS
# Languages in one bitmask; further ones go to further filters.
_BITS = 64
# Text handled at a time; its n-grams need about 50 bytes of memory per byte.
_SLICE_BYTES = 1 << 20


@dataclass
class LanguageModel:
    """Filters of up to 64 languages each; ``languages`` has the most frequent first."""

    languages: list[str]
    filters: list[np.ndarray]
    false_rates: np.ndarray


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id", sample_docs: int = 500) -> LanguageModel:
    """Fill the filters from labelled documents.

    Takes the ``sample_docs`` labelled texts of each language whose ids hash lowest (all, if
    there are fewer) and every n-gram found in at least one in a hundred of them. The
    filters are as large as their n-grams need. Rows with a null text or label are not used.
    """
    spark = docs.sparkSession
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).cast("string").alias("lang"), F.xxhash64(id_col).alias("hash")) \
        .where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    # A cut-off that about four times the sample passes: only their texts are moved and ranked.
    # There is one row per language, so it can be sent to every task.
    limits = F.broadcast(spark.createDataFrame(
        [(lang, _cut_off((4 * sample_docs + 100) / totals[lang]), min(sample_docs, totals[lang])) for lang in languages],
        "lang string, last bigint, sampled bigint"))
    by_hash = Window.partitionBy("lang").orderBy("hash", "id", F.xxhash64("text"))
    sample = labelled.join(limits, "lang").where("hash <= last").withColumn("rank", F.row_number().over(by_hash)) \
        .where(F.col("rank") <= sample_docs).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            offsets, data = text_bytes(pc.utf8_lower(batch.column(1)))
            for first, last in slices(offsets, _SLICE_BYTES):
                grams, valid, bounds = _ngrams(data, offsets, first, last)
                for lang in set(langs[first:last]):
                    own = [np.unique(grams[a:b][valid[a:b]]) for a, b, x in
                           zip(bounds[:-1], bounds[1:], langs[first:last]) if x == lang]
                    values, docs_with = np.unique(np.concatenate(own), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(values), pa.string()), pa.array(values.astype(np.int64)),
                         pa.array(docs_with)], names=["lang", "gram", "docs"])

    kept = sample.mapInArrow(counted, "lang string, gram bigint, docs bigint") \
        .groupBy("lang", "gram").agg(F.sum("docs").alias("docs")) \
        .join(limits, "lang").where("docs * 100 >= sampled").select("lang", "gram").toArrow()
    names, values = np.array(kept["lang"].to_pylist(), object), kept["gram"].to_numpy().astype(np.uint64)
    own = [values[names == lang] for lang in languages]
    slots = _slots_for(max(map(len, own), default=0))
    filters = [np.zeros(slots, _mask_type(len(languages[at:at + _BITS])))
               for at in range(0, len(languages), _BITS)]
    rates = np.zeros(len(languages))
    for k, grams in enumerate(own):
        table, bit = filters[k // _BITS], k % _BITS
        for places in _slots(grams, slots):
            table[places] |= table.dtype.type(1 << bit)
        rates[k] = float(np.mean((table >> table.dtype.type(bit)) & table.dtype.type(1))) ** PROBES
    return LanguageModel(languages, filters, rates)


def _cut_off(share: float) -> int:
    """The 64-bit hash below which ``share`` of all hashes lie."""
    return min(int(share * 2 ** 64), 2 ** 64 - 1) - 2 ** 63


def _slots_for(ngrams: int) -> int:
    """A power of two large enough for the false-positive rate."""
    wanted = -PROBES * ngrams / math.log(1 - FALSE_RATE ** (1 / PROBES))
    return 1 << max(10, math.ceil(math.log2(max(wanted, 1))))


def predict_language(text: Column, model: LanguageModel, spark) -> Column:
    """A struct of the predicted language, its score from 0 to 1 and the text's number of n-grams.

    A null text or one without a letter is ``und`` with score 0, as is every text
    when no language was learned. A text with letters but no known n-gram gets the
    most frequent language with score 0; ties go to the more frequent language.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0).cast("bigint").alias("ngrams"))
    if not model.languages:
        return nothing
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,ngrams:bigint>")
    def identified(texts: pa.Array) -> pa.Array:
        model = shared.value
        offsets, data = text_bytes(pc.utf8_lower(texts))
        parts, counts = [np.zeros((0, len(model.languages)))], [np.zeros(0, np.int64)]
        for first, last in slices(offsets, _SLICE_BYTES):
            found, count = _shares(model, *_ngrams(data, offsets, first, last))
            parts.append(found)
            counts.append(count)
        shares = np.concatenate(parts)
        best = shares.argmax(axis=1)
        names = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays(
            [names, pa.array(shares[np.arange(len(best)), best]), pa.array(np.concatenate(counts))],
            names=["lang", "score", "ngrams"])

    return F.when(text.rlike(r"\p{L}"), identified(text)).otherwise(nothing)


def in_known_language(text: Column, model: LanguageModel, spark, min_ngrams: int = 20,
                      min_score: float = 0.05) -> Column:
    """Whether a text can be in one of the learned languages.

    It is not if it is null, has no letter, or has at least ``min_ngrams`` n-grams of which
    no language holds more than chance gives. Shorter texts tell too little to be rejected,
    and so does every text with a letter when no language was learned.
    """
    if not model.languages:
        return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = predict_language(text, model, spark)
    return (found["lang"] != UNDETERMINED) & ((found["ngrams"] < min_ngrams) | (found["score"] >= min_score))


def _shares(model: LanguageModel, grams: np.ndarray, valid: np.ndarray, bounds: np.ndarray):
    """Share of each text's n-grams that each language holds, without false positives, and their number."""
    grams = grams[valid]
    ends = np.concatenate(([0], np.cumsum(valid)))[bounds]
    slots = list(_slots(grams, len(model.filters[0])))
    hits = np.zeros((len(bounds) - 1, len(model.languages)))
    for k, table in enumerate(model.filters):
        masks = table[slots[0]]
        for more in slots[1:]:
            masks &= table[more]
        for lang in range(k * _BITS, min(len(model.languages), (k + 1) * _BITS)):
            bit = (masks >> masks.dtype.type(lang % _BITS)) & masks.dtype.type(1)
            hits[:, lang] = np.diff(np.concatenate(([0], np.cumsum(bit, dtype=np.int64)))[ends])
    shares = hits / np.maximum(np.diff(ends), 1)[:, None]
    return np.clip((shares - model.false_rates) / np.maximum(1 - model.false_rates, 1e-9), 0, 1), np.diff(ends)


def _ngrams(data: np.ndarray, offsets: np.ndarray, first: int, last: int):
    """The n-gram starting at each byte, whether it counts, and the texts' bounds.

    An n-gram may begin or end at a word's edge but not reach into another word.
    """
    own = data[offsets[first]:offsets[last]]
    bounds = offsets[first:last + 1] - offsets[first]
    count = max(0, len(own) - NGRAM_BYTES + 1)
    letter = ~_NO_LETTER[own]
    plain = np.where(letter, own, np.uint8(32)).astype(np.uint64)
    grams = np.zeros(len(own), np.uint64)
    valid = np.zeros(len(own), bool)
    if count:
        valid[:count] = True
        for k in range(NGRAM_BYTES):
            grams[:count] |= plain[k:k + count] << np.uint64(8 * k)
            if 0 < k < NGRAM_BYTES - 1:
                valid[:count] &= letter[k:k + count]
        for back in range(1, NGRAM_BYTES):
            at = bounds[1:] - back
            valid[at[at >= 0]] = False
    return grams, valid, bounds


def _slots(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    spread = mixed(grams)
    step = spread >> np.uint64(32) | np.uint64(1)
    for _ in range(PROBES):
        yield (spread & np.uint64(size - 1)).astype(np.int64)
        spread = spread + step


def _mask_type(languages: int):
    return next(kind for kind, bits in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64))
                if languages <= bits)
