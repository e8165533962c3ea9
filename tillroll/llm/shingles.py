"""Sets of hashed word sequences (shingles) from whole texts, a batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACES = b"\x09\x0a\x0b\x0c\x0d"
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + SPACES, b"abcdefghijklmnopqrstuvwxyz" + b" " * len(SPACES))
_RANDOM = np.random.default_rng(2024)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
PLACE_CODES = _RANDOM.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
CHUNK_BYTES = 4_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash and the start of every word of folded bytes."""
    codes = np.frombuffer(raw, np.uint8)
    inside = codes != 32
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    letters = codes[inside]
    firsts = starts - np.cumsum(~inside)[starts]
    sizes = np.diff(np.append(firsts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(firsts, sizes)
    sums = np.add.reduceat(BYTE_CODES[letters] * POWERS[place % len(POWERS)], firsts)
    return mix(sums + sizes.astype(np.uint64)), starts


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """For each UTF-8 text its sorted distinct shingle hashes. Words are runs of
    anything but ASCII white space, with A-Z in lower case. A text with fewer
    words has one shingle of all of them; one without words has none."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) < CHUNK_BYTES):
            size += len(texts[end]) + 1
            end += 1
        hashes, starts = word_hashes(b" ".join(texts[at:end]).translate(FOLD))
        borders = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts[at:end]]))
        n = max(0, len(hashes) - words + 1)
        runs = np.zeros(n, np.uint64)
        for i in range(words):
            runs += hashes[i:i + n] * PLACE_CODES[i % 64]
        runs = mix(runs)
        for first, last in zip(borders, borders[1:]):
            if last - first >= words:
                yield np.unique(runs[first:last - words + 1])
            elif last > first:
                codes = PLACE_CODES[:last - first]
                yield mix(np.array([(hashes[first:last] * codes).sum(dtype=np.uint64) + np.uint64(last - first)]))
            else:
                yield np.zeros(0, np.uint64)
        at = end
