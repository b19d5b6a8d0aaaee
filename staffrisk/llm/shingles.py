"""Word shingles of a text as 64-bit hashes, and MinHash signatures of them."""

from __future__ import annotations

import re

import numpy as np

SPACE = b" \t\n\v\f\r"
IS_SPACE = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(SPACE, np.uint8))
CHUNK_BYTES = 1 << 18  # long texts are hashed piece by piece, cut between words
SPACE_PATTERN = re.compile(rb"[ \t-\r]")


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers, so that sums of them hash well."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = powers(BASE, CHUNK_BYTES)
INVERSE_POWERS = powers(pow(BASE, -1, 2**64), CHUNK_BYTES)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and bytes of each word (maximal run without ASCII white space), in text order."""
    parts, at = [], 0
    while at < len(data):
        end = at + CHUNK_BYTES
        if end < len(data):
            cut = max(data.rfind(c, at, end) for c in (b" ", b"\n", b"\t", b"\v", b"\f", b"\r"))
            if cut <= at:
                gap = SPACE_PATTERN.search(data, end)
                cut = gap.start() if gap else len(data)
            end = cut
        parts.append(chunk_hashes(data[at:end]))
        at = end if end > at else at + 1
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return parts[0] if len(parts) == 1 else tuple(map(np.concatenate, zip(*parts)))


def chunk_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes from one running sum of byte values times powers of a base."""
    a = np.frombuffer(data, np.uint8)
    n = len(a)
    power, inverse = (POWERS, INVERSE_POWERS) if n <= CHUNK_BYTES else (
        powers(BASE, n), powers(pow(BASE, -1, 2**64), n))
    inside = np.empty(n + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~IS_SPACE[a]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.empty(n + 1, np.uint64)
    total[0] = 0
    np.cumsum(BYTE_VALUES[a] * power[:n], out=total[1:])
    sizes = ends - starts
    return mix((total[ends] - total[starts]) * inverse[starts] + sizes.astype(np.uint64)), sizes


def window_hashes(words: np.ndarray, span: int) -> np.ndarray:
    """One hash for each run of ``span`` words, in text order."""
    count = max(0, len(words) - span + 1)
    s = words[:count] + np.uint64(span)
    for k in range(1, span):
        s = mix(s * np.uint64(BASE) + words[k : count + k])
    return s


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, letters A-Z lower-cased.

    A shorter text gives one hash of its whole word sequence; a text without words none.
    """
    if not text:
        return np.empty(0, np.uint64)
    found, _ = word_hashes(text.encode().lower())
    return np.unique(window_hashes(found, min(words, len(found))))


class MinHash:
    """Signatures of ``size`` coordinates; two sets agree in each with probability Jaccard.

    A coordinate's hash also tells which coordinate it is, so equal hashes mean equal places.
    """

    def __init__(self, size: int):
        self.places = mix(np.arange(1000, 1000 + size, dtype=np.uint64))
        self.factors = self.places | np.uint64(1)

    def __call__(self, members: np.ndarray) -> np.ndarray:
        least = None
        for at in range(0, len(members), 2048):
            low = (members[at : at + 2048, None] * self.factors).min(axis=0)
            least = low if least is None else np.minimum(least, low)
        return mix(least + self.places).astype(np.int64)
