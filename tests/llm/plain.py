"""Plain Python versions of what the corpus operators compute, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = " \t\n\x0b\x0c\r"


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def common_lines(texts: dict[int, str | None], least: int = 10) -> dict[int, tuple[int, int, str]]:
    """By id: lines, dropped lines and what is left, without lines found in ``least`` texts."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    seen = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")})
    out = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < least]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def quality(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows of five."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    count = Counter(windows)
    covered = {k + d for k, w in enumerate(windows) if count[w] > 1 for d in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def shingle_set(text: str | None, size: int = 3) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return set()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))}


def components(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest id that each id reaches over links."""
    root = {i: i for i in ids}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def similar(texts: dict[int, str | None], percent: int = 90, size: int = 3) -> dict[int, tuple[int, int, int]]:
    """By id: shingles, smallest id reachable over links, and number of links."""
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    pairs = {(a, b) for h in holders.values() for a in h for b in h if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root, count = components(list(texts), links), Counter(x for pair in links for x in pair)
    return {i: (len(sets[i]), root[i], count[i]) for i in texts}


def repeated_bytes(texts: dict[int, str | None], length: int = 50) -> dict[int, tuple[int, int, int, str]]:
    """By id: bytes, removed bytes, removed runs and a digest of what is left."""
    first: dict[bytes, int] = {}
    data = {i: (texts[i] or "").encode() for i in sorted(texts)}
    out = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if first.setdefault(b[k : k + length], i) < i:
                gone[k : k + length] = b"\x01" * length
        left = bytes(x for x, g in zip(b, gone) if not g)
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[i] = (len(b), sum(gone), runs, sha(left))
    return out
