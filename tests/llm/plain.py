"""Plain single-machine versions of the corpus operators, for comparison on small inputs."""

from __future__ import annotations

import re
from collections import defaultdict

import xxhash

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _spans(text: str, kinds: dict) -> list[tuple[int, int, str, int]]:
    found = []
    for rank, (kind, (pattern, fits)) in enumerate(kinds.items()):
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if fits(m)]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def personal_data(text: str) -> list[str]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return _spans(text, {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)})


def secrets(text: str) -> list[str]:
    return _spans(text, {
        "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                   lambda m: len(m[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(A_TO_Z))


def benchmark_overlap(docs: list[str | None], items: dict[str, str | None]) -> list[tuple[int, int, list[str]]]:
    """Per document: words, words inside a passage, items."""
    windows = defaultdict(set)
    for item, text in items.items():
        w = words(text)
        for i in range(max(len(w) - 12, 1 if w else 0)):
            windows[tuple(w[i:i + 13])].add(item)
    sizes, out = {len(w) for w in windows}, []
    for text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (passage := tuple(w[i:i + size])) in windows:
                    found |= windows[passage]
                    hit.update(range(i, i + size))
        out.append((len(w), len(hit), sorted(found)))
    return out


def repeats(texts: list[bytes], size: int = 100) -> list[list[tuple[int, int]]]:
    """Per text, the stretches covered by strings that also start earlier."""
    seen, out = set(), []
    for text in texts:
        spans: list[tuple[int, int]] = []
        for i in range(len(text) - size + 1):
            string = text[i:i + size]
            if string in seen:
                if spans and i <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], i + size)
                else:
                    spans.append((i, i + size))
            seen.add(string)
        out.append(spans)
    return out


def simhash(text: str | None, size: int = 4) -> int:
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(A_TO_Z))
    if not w:
        return 0
    shingles = [" ".join(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], bits: int = 4) -> dict[int, int]:
    """Smallest key that links of at most `bits` differing bits lead to."""
    root = {k: k for k in prints}
    find = lambda k: k if root[k] == k else find(root[k])
    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: find(k) for k in keys}


def phrases(docs: list[tuple[str | None, str | None]], longest: int, top: int) -> list[tuple]:
    """Strongest phrases of each language, with at least ten occurrences and no longer phrase behind half of them."""
    counts, sizes, out = defaultdict(lambda: defaultdict(int)), defaultdict(int), []
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            w = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(w)
            for n in range(1, longest + 1):
                for i in range(len(w) - n + 1):
                    counts[lang or "und"][tuple(w[i:i + n])] += 1
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 50 * f[p[i:j]]}
        rows = []
        for p, a in found.items():
            if p not in inside:
                score, _, l, r = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, sizes[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return out


def determinant(matrix: list[list[int]]) -> int:
    """Exact determinant by expansion along the first row."""
    if not matrix:
        return 1
    return sum((-1) ** i * v * determinant([row[:i] + row[i + 1:] for row in matrix[1:]])
               for i, v in enumerate(matrix[0]))
