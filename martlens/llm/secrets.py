"""Secrets in texts: fixed patterns, and strings that look random.

Two character Markov models give the likelihood of each long run of identifier
characters, one learned from strings that the patterns find and one from all other
runs. A stretch of a run that is far more likely to be random is reported as well,
so a key is also found inside an address or a path. Only DataFrame functions are used.
"""

from __future__ import annotations

import json
import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import lowest_hashed

# Kinds in their order of listing: pattern, the secret's group when the whole match is
# group 1, least characters of the secret.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 1, 18),
    "hex": (r"[0-9a-f]+", 1, 16),
}
RANDOM = "random"
# Runs of characters that identifiers and encoded keys are made of. An equals sign only ends
# one, so a name and its value are two runs.
_RUN = r"[A-Za-z0-9+/_.-]{16,}=*"
_FIRST, _WIDTH = ord("+"), ord("z") - ord("+") + 1
_SPAN = "struct<start:int,kind_no:int,end:int,kind:string>"


def _matches(text: Column, pattern: str, group: int, least: int, kind_no: int, kind: str) -> Column:
    """Spans of the leftmost non-overlapping matches, without those whose ``group`` is short.

    Each step of the extraction takes the text before a match and the match itself, so
    the running sum of lengths gives the positions.
    """
    steps = rf"(?s).*?(?:({pattern})|\z)"
    taken, found, value = (F.transform(F.regexp_extract_all(text, F.lit(steps), F.lit(k)), F.length)
                           for k in (0, 1, group))
    lengths = F.arrays_zip(taken.alias("taken"), found.alias("found"), value.alias("value"))

    def step(done: Column, x: Column) -> Column:
        end = done["at"] + x["taken"]
        span = F.struct((end - x["found"]).alias("start"), F.lit(kind_no).alias("kind_no"),
                        end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(x["value"] >= least, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    spans = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(pattern), spans).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start and kind; positions count characters, end exclusive."""
    return F.array_sort(F.concat(*[_matches(text, *rule, no, kind) for no, (kind, rule) in enumerate(PATTERNS.items())]))


def _runs(text: Column) -> Column:
    """Runs of identifier characters, each as its span and its characters."""
    return F.arrays_zip(_matches(text, _RUN, 1, 16, len(PATTERNS), RANDOM).alias("span"),
                        F.regexp_extract_all(text, F.lit(_RUN), F.lit(0)).alias("run"))


def _apart(span: Column, spans: Column) -> Column:
    return ~F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def _pairs(run: Column) -> Column:
    """Number of each pair of following characters."""
    codes = F.transform(F.filter(F.split(run, ""), lambda c: c != ""), lambda c: F.ascii(c) - _FIRST)
    return F.transform(F.array(codes), lambda c: F.zip_with(
        F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), lambda a, b: a * _WIDTH + b))[0]


def _judged_as(pair: int) -> int:
    """Pairs without a small letter are judged by small letters, so names in capitals are ordinary."""
    a, b = (chr(code + _FIRST) for code in divmod(pair, _WIDTH))
    if a.islower() or b.islower():
        return pair
    return (ord(a.lower()) - _FIRST) * _WIDTH + ord(b.lower()) - _FIRST


def learn_random_strings(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                         sample_docs: int = 4000, weight: float = 30.0) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of following characters.

    Learned from the ``sample_docs`` texts whose ids hash lowest: the secrets that the patterns
    find, without the names before them, are random, every other run is ordinary. Behind each character, ``weight`` pairs are
    added: evenly spread for random strings, and as frequent as single characters for
    ordinary ones. Without any sample no run stands out.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("id"))
    sample = lowest_hashed(texts.where("text is not null"), "id", sample_docs)
    found = sample.withColumn("spans", pattern_spans(F.col("text")))

    def secret(span: Column) -> Column:
        whole = F.substr(F.col("text"), span["start"] + 1, span["end"] - span["start"])
        pattern, group, _ = PATTERNS["assign"]
        return F.when(span["kind"] == "assign", F.regexp_extract(whole, f"({pattern})", group)).otherwise(whole)

    ordinary = F.filter(_runs(F.col("text")), lambda r: _apart(r["span"], F.col("spans")))
    runs = found.select(F.explode(F.concat(
        F.transform("spans", lambda s: F.struct(F.lit(True).alias("random"), secret(s).alias("run"))),
        F.transform(ordinary, lambda r: F.struct(F.lit(False).alias("random"), r["run"].alias("run"))),
    )).alias("x")).select("x.*")
    pairs = runs.where(F.length("run") > 1).select("random", F.explode(_pairs(F.col("run"))).alias("pair"))
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for label, pair, n in pairs.groupBy("random", "pair").count().collect():
        counts[label][_judged_as(pair)] += n
    symbols = [ord(c) - _FIRST for c in map(chr, range(_FIRST, _FIRST + _WIDTH)) if c.isalnum() or c in "+/_.=-"]
    even = {b: 1 / len(symbols) for b in symbols}
    seen = {b: sum(counts[False][a * _WIDTH + b] for a in symbols) + 0.5 for b in symbols}
    single = {b: n / sum(seen.values()) for b, n in seen.items()}
    ratios = [0.0] * (_WIDTH * _WIDTH)
    for a in symbols:
        for label, behind, sign in ((True, even, 1), (False, single, -1)):
            total = sum(counts[label][a * _WIDTH + b] for b in symbols)
            for b in symbols:
                pair = a * _WIDTH + b
                ratios[pair] += sign * math.log((counts[label][pair] + weight * behind[b]) / (total + weight))
    return [ratios[_judged_as(pair)] for pair in range(len(ratios))]


def _random_stretches(run: Column, table: Column, threshold: float) -> Column:
    """The (start, end) of stretches whose ratios add up to ``threshold`` or more.

    A stretch starts anew where its sum falls to 0 or by ``threshold`` below its peak, and
    ends at the peak. So no stretch that reaches the threshold by itself is missed.
    """
    def state(at, total, start, peak, end, found) -> Column:
        return F.struct(at.alias("at"), total.alias("total"), start.alias("start"), peak.alias("peak"),
                        end.alias("end"), found.alias("found"))

    def kept(s: Column) -> Column:
        return F.when(s["peak"] >= threshold, F.concat(s["found"], F.array(
            F.struct(s["start"].alias("start"), s["end"].alias("end"))))).otherwise(s["found"])

    def step(s: Column, ratio: Column) -> Column:
        at, total = s["at"] + 1, s["total"] + ratio
        return F.when((total <= 0) | (total <= s["peak"] - threshold),
                      state(at, F.lit(0.0), at, F.lit(0.0), at, kept(s))) \
            .when(total > s["peak"], state(at, total, s["start"], total, at + 1, s["found"])) \
            .otherwise(state(at, total, s["start"], s["peak"], s["end"], s["found"]))

    none = F.array().cast("array<struct<start:int,end:int>>")
    begin = state(F.lit(0), F.lit(0.0), F.lit(0), F.lit(0.0), F.lit(0), none)
    return F.aggregate(F.transform(_pairs(run), lambda pair: F.get(table, pair)), begin, step, kept)


def find_secrets(text: Column, ratios: list[float], threshold: float = 25.0) -> Column:
    """All spans of a text, as an array of (start, kind_no, end, kind) by start and kind.

    Next to the patterns' spans these are the stretches of identifier characters whose
    log-likelihood ratio is at least ``threshold`` and that overlap none of them. On both
    sides a stretch reaches to the next ``/`` or ``.``, or only from it if at most three
    characters lie beyond it. A null or empty text has none.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    table = F.from_json(F.lit(json.dumps([round(r, 4) for r in ratios])), "array<double>")

    def whole_parts(r: Column, part: Column) -> Column:
        own = F.substr(r["run"], part["start"] + 1, part["end"] - part["start"])
        over = [F.length(F.regexp_extract(own, p, 0)) for p in (r"^[^/.]{0,3}[/.]", r"[/.][^/.]{0,3}$")]
        before = F.regexp_extract(F.substr(r["run"], F.lit(1), part["start"]), r"[^/.]*$", 0)
        behind = F.regexp_extract(F.substr(r["run"], part["end"] + 1, F.length(r["run"])), r"^[^/.]*", 0)
        start = part["start"] + F.when(over[0] > 0, over[0]).otherwise(-F.length(before))
        end = part["end"] + F.when(over[1] > 0, -over[1]).otherwise(F.length(behind))
        return F.struct((r["span"]["start"] + start).alias("start"), F.lit(len(PATTERNS)).alias("kind_no"),
                        (r["span"]["start"] + end).alias("end"), F.lit(RANDOM).alias("kind"))

    found = F.array_distinct(F.flatten(F.transform(_runs(text), lambda r: F.transform(
        _random_stretches(r["run"], table, threshold), lambda part: whole_parts(r, part)))))
    return F.transform(F.array(pattern_spans(text)), lambda spans: F.array_sort(F.concat(
        spans, F.filter(found, lambda span: _apart(span, spans)))))[0]


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of every span; spans that overlap share one."""
    def step(done: Column, span: Column) -> Column:
        gap = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["text"])
                        .otherwise(F.concat(done["text"], gap, F.lit(mark))).alias("text"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
        lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1, F.length(text)))))
