"""Hashing all words of many texts at once, without a loop over words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ordermend.llm.common import LOWER_ASCII, SPACES

# Any fixed odd numbers and a fixed random value per byte serve; they only have to stay the same.
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES.encode())] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of BASE and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


@dataclass(frozen=True)
class Words:
    """The words of some texts in order: a 64-bit hash each, and where each text's words begin."""

    hashes: np.ndarray
    bounds: np.ndarray  # one more than texts


def hash_words(texts: list[str]) -> Words:
    """Lower-case A-Z, split at white space and hash every word."""
    parts = [t.encode("utf-8", "surrogatepass").translate(LOWER_ASCII) for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    space = IS_SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    power, inverse = powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * power[:len(data)], dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    begins = np.cumsum([1, *(len(p) + 1 for p in parts)])
    return Words(hashes, np.searchsorted(starts, begins))
