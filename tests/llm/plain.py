"""Plain Python versions of the corpus operators, for small inputs."""

from __future__ import annotations

import hashlib
import re

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def repeated_passages(docs: list[tuple[int, str | None]], window: int = 13) -> dict[int, tuple]:
    """doc_id: (words, removed words, SHA-256 of the kept words)."""
    words = {i: WORD.findall(t or "") for i, t in docs}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k:k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


def simhash(text: str | None, shingle: int = 4) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    parts = [" ".join(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], radius: int = 4) -> dict[int, int]:
    """The smallest id reachable from each id over links of at most ``radius`` bits."""
    top = {i: i for i in prints}

    def find(i: int) -> int:
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                a_top, b_top = find(a), find(b)
                top[max(a_top, b_top)] = min(a_top, b_top)
    return {i: find(i) for i in ids}


ASSIGN = re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
                    r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def pattern_spans(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, kind) of every match of the fixed patterns."""
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def contained(text: str | None, item: str | None, shingle: int = 5) -> float:
    """Share of the item's shingles that the text holds."""
    words = [re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (t or "").lower()) for t in (text, item)]
    length = min(shingle, len(words[1]))
    own, wanted = ({tuple(w[k:k + length]) for k in range(len(w) - length + 1)} if length else set() for w in words)
    return len(own & wanted) / len(wanted) if wanted else 0.0


def conversation(turns: list[tuple]) -> tuple:
    """(turns, their SHA-256, characters and SHA-256 of the assistant's texts) of (turn, role, text) rows."""
    rows = sorted((turn is not None, turn or 0, role or "", text or "") for turn, role, text in turns)
    learned = "".join(text for _, _, role, text in rows if role == "assistant")
    return (len(rows), sha("".join(f"{role}\n{text}\n" for _, _, role, text in rows)), len(learned), sha(learned))


def top_products(vectors: list[tuple[int, list[float]]], queries: set[int], k: int) -> set[tuple]:
    """(query, rank, vector, product) of the highest products; ties go to the smaller id."""
    out = set()
    for q, a in vectors:
        if q in queries:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)[:k]
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return out


def random_spans(text: str | None, ratios: list[float], threshold: float = 25.0) -> list[tuple[int, int]]:
    """Spans of the stretches that look random and touch no pattern's span."""
    taken, out = [(s[0], s[2]) for s in pattern_spans(text)], set()
    for run in re.finditer(r"[A-Za-z0-9+/_.-]{16,}=*", text or ""):
        own, stretches = run[0], []
        total = peak = 0.0
        start = end = 0
        for k in range(1, len(own)):
            total += round(ratios[(ord(own[k - 1]) - 43) * 80 + ord(own[k]) - 43], 4)
            if total <= 0 or total <= peak - threshold:
                stretches.append((peak, start, end))
                total, peak, start = 0.0, 0.0, k
            elif total > peak:
                peak, end = total, k + 1
        for score, start, end in [*stretches, (peak, start, end)]:
            if score >= threshold:
                stretch = own[start:end]
                lead, tail = re.match(r"[^/.]{0,3}[/.]", stretch), re.search(r"[/.][^/.]{0,3}$", stretch)
                behind = min((at for c in "/." if (at := own.find(c, end)) >= 0), default=len(own))
                start = start + lead.end() if lead else max(own.rfind(c, 0, start) for c in "/.") + 1
                end = end - len(tail[0]) if tail else behind
                out.add((run.start() + start, run.start() + end))
    return sorted(s for s in out if not any(a < s[1] and s[0] < b for a, b in taken))
