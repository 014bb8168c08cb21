"""Hashes of words and word shingles for whole batches of texts at once.

A word is a run of bytes other than space and tab..carriage return, with A-Z
lower-cased. A word's hash is a polynomial over random values of its bytes, so
one running sum over a buffer gives all word hashes by subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes handled at once; the arrays made for them take about fifty times as much.
SLICE = 1_000_000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_random = np.random.default_rng(20)
_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, SLICE + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits of a 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of each run data[first:last]; runs do not overlap and ascend."""
    out, i = np.zeros(len(first), np.uint64), 0
    while i < len(first):
        at = int(first[i])
        j = max(i + 1, int(np.searchsorted(last, at + SLICE, "right")))
        b = data[at:int(last[j - 1])]
        total = np.zeros(len(b) + 1, np.uint64)
        np.cumsum(_VALUE[b] * _power(_BASE, len(b)), out=total[1:])
        f = first[i:j] - at
        out[i:j] = (total[last[i:j] - at] - total[f]) * _power(_INVERSE, len(b) + 1)[f]
        i = j
    return mixed(out)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of every word of a buffer."""
    b = np.frombuffer(data.translate(_LOWER), np.uint8)
    inside = np.concatenate(([False], ~_SPACE[b], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], run_hashes(b, edges[::2], edges[1::2])


def joined(texts: Sequence[str | None]) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """(index of the first text, texts joined by line feeds, their starts and
    the end), a few megabytes at a time."""
    first = 0
    while first < len(texts):
        sizes, parts = [0], []
        while first + len(parts) < len(texts) and (not parts or sizes[-1] < SLICE):
            part = (texts[first + len(parts)] or "").encode("utf-8", "surrogatepass")
            parts.append(part)
            sizes.append(sizes[-1] + len(part) + 1)
        yield first, b"\n".join(parts), np.array(sizes)
        first += len(parts)


def text_words(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """(index, word hashes) of each text, in order."""
    for first, data, sizes in joined(texts):
        starts, hashes = word_hashes(data)
        cuts = np.searchsorted(starts, sizes)
        for i in range(len(sizes) - 1):
            yield first + i, hashes[cuts[i]:cuts[i + 1]]


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of k words; of the whole text if it is shorter."""
    n = len(words)
    if not n:
        return words
    h = np.zeros(max(n - k, 0) + 1, np.uint64)
    for i in range(min(k, n)):
        h = mixed(h + words[i:i + len(h)] * np.uint64(2 * i + 3))
    return h
