"""Vectorised 64-bit hashes of the words of a text, equal on every machine."""

from __future__ import annotations

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Odd base of the rolling hash and its inverse modulo 2**64.
BASE = 0x5851F42D4C957F2D
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Classes of bytes: a word is a run of one class, and class 0 separates words.
BY_SPACE = np.ones(256, np.uint8)
BY_SPACE[[9, 10, 11, 12, 13, 32]] = 0
#: Letters (and all of UTF-8 above ASCII), digits and other signs apart.
BY_KIND = np.where(BY_SPACE, np.uint8(3), np.uint8(0))
BY_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
BY_KIND[48:58] = 2


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each integer (the splitmix64 finaliser)."""
    x = x + GOLDEN
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value for each byte, so that the rolling hash sees no small numbers.
BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Words:
    """Hashes of the words of a text; keeps the powers it needs between calls."""

    def __init__(self, classes: np.ndarray = BY_SPACE) -> None:
        self.classes = classes
        self.up = self.down = np.empty(0, np.uint64)

    def __call__(self, text: str | bytes) -> np.ndarray:
        raw = np.frombuffer(text if isinstance(text, bytes) else text.encode("utf-8", "replace"), np.uint8)
        if len(raw) >= len(self.up):
            self.up, self.down = _powers(BASE, 2 * len(raw) + 1), _powers(BASE_INVERSE, 2 * len(raw) + 1)
        kinds = np.concatenate([[0], self.classes[raw], [0]])
        edges = np.flatnonzero(kinds[1:] != kinds[:-1])
        inside = kinds[edges + 1] > 0
        start, end = edges[inside], edges[1:][inside[:-1]]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[raw] * self.up[: len(raw)], out=sums[1:])
        return mix((sums[end] - sums[start]) * self.down[start])
