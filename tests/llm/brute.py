"""Plain Python versions of what the text operators compute, for small inputs."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def components(nodes: list, linked) -> dict:
    """The smallest node that each node reaches, by a search from every one."""
    out: dict = {}
    for start in sorted(nodes):
        if start in out:
            continue
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node in out:
                continue
            out[node] = start
            waiting += [n for n in nodes if n not in out and linked(node, n)]
    return out


def simhash(text: str) -> int:
    words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def repeated_bytes(texts: list[bytes], length: int) -> list[list[bool]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        covered = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                covered[i : i + length] = [True] * length
        out.append(covered)
    return out


def text_counts(text: str) -> tuple[int, ...]:
    words = WORDS.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def cosines(vectors: np.ndarray) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit @ unit.T


FORMATS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def fixed_formats(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all e-mail and IP addresses, cards and phone numbers."""

    def passes(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c in "0123456789"]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [(k, m.start(), m.end()) for k, p in FORMATS.items() for m in p.finditer(text) if passes(k, m[0])]
