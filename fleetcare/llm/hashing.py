"""Vectorised 64-bit fingerprints of the words of many texts."""

from __future__ import annotations

from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, and which bytes are blanks."""
    blank = np.zeros(256, bool)
    blank[list(b" \t\n\x0b\x0c\r")] = True
    return np.random.default_rng(7).integers(0, 2**64, 256, "u8"), blank


_POWERS = [np.ones(1, "u8"), np.ones(1, "u8")]


def _powers(n: int) -> list[np.ndarray]:
    """The first n or more powers of the base and of its inverse."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(1 << n.bit_length(), base, "u8")
            factors[0] = 1
            _POWERS[k] = np.multiply.accumulate(factors)
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint for every word of all texts in a row, and where each text's words start.

    Words are runs of bytes other than the blanks. The second array has one more
    entry than there are texts.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", "u1")
    numbers, blanks = _tables()
    powers, inverses = _powers(len(data) + 1)
    blank = blanks[data]
    ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    starts = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
    if not blank[0]:
        starts = np.concatenate([[0], starts])
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum(numbers[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype("u8"))
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, bounds)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint for each `size` words in a row, wherever texts begin and end."""
    if len(hashes) < size:
        return np.zeros(0, "u8")
    powers, inverses = _powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, "u8")
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    n = len(hashes) - size + 1
    return mix((sums[size:] - sums[:n]) * inverses[:n])
