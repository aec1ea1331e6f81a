"""Polynomial hashes of all prefixes of a byte string, from which any substring's hash follows."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_RANDOM = np.random.default_rng(20)
_BASES = tuple(int(b) | 1 for b in _RANDOM.integers(1 << 62, 1 << 63, 2))
_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)  # a random number for each byte


@lru_cache(16)
def _power_table(base: int, size: int) -> np.ndarray:
    table = np.ones(size, np.uint64)
    done = 1
    while done < size:
        more = min(done, size - done)
        table[done : done + more] = table[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return table


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, 1 << max(12, (n - 1).bit_length()))[:n]


def prefix_hashes(data: np.ndarray, base: int = 0) -> np.ndarray:
    """Hash of ``data[:i]`` for every i, modulo 2**64; ``base`` 0 or 1 picks one of two independent ones."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASES[base], len(data)), out=out[1:])
    return out


def substring_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = 0) -> np.ndarray:
    """Well-mixed hashes of the substrings from ``starts`` to ``ends``, equal wherever they stand."""
    back = _powers(pow(_BASES[base], -1, 1 << 64), len(prefixes))
    return mixed((prefixes[ends] - prefixes[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def unmixed(h: np.ndarray) -> np.ndarray:
    """The number that ``mixed`` turns into ``h``."""
    h = h ^ (h >> np.uint64(31)) ^ (h >> np.uint64(62))
    h = h * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    h = h ^ (h >> np.uint64(27)) ^ (h >> np.uint64(54))
    h = h * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return h ^ (h >> np.uint64(30)) ^ (h >> np.uint64(60))
