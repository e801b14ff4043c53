"""Rolling hashes over whole texts, in NumPy.

A text is a sequence of symbols: its UTF-8 bytes, or its words. Hashes are
polynomials modulo 2**64, so that the hash of any stretch follows from running
sums (Rabin-Karp) and no window is ever built. All functions work on one text at
a time in memory proportional to it.

Windows of a fixed length are grouped by *anchors*. The anchor of a window is the
short stretch inside it with the least scrambled hash. It depends on nothing but the window's
own content, so equal windows have equal anchors at the same place. A run of
neighbouring windows shares an anchor, which makes about two rows for each
``window`` symbols instead of one row per symbol. A window whose anchor occurs
only once cannot occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: The white space that separates words: blank, and tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    up, down = _powers(1 << max(17, (n - 1).bit_length()))
    return up[:n], down[:n]


def running_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which :func:`stretch_hashes` takes the hash of any stretch."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``starts[i]:ends[i]``."""
    return (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all stretches of ``length`` symbols, by their start."""
    n = max(0, len(sums) - length)
    return (sums[length:length + n] - sums[:n]) * powers(len(sums))[1][:n]


def byte_codes(data: bytes) -> np.ndarray:
    return BYTE_CODES[np.frombuffer(data, np.uint8)]


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which words start and end."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[np.frombuffer(data, np.uint8)]
    turns = np.flatnonzero(np.diff(inside))
    return turns[::2], turns[1::2]


def word_codes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit code per word, from its bytes."""
    return scramble(stretch_hashes(running_sums(byte_codes(data)), starts, ends) + (ends - starts).astype(np.uint64))


def least_in_window(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring keys."""
    size = 1
    while size * 2 <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    rest = width - size
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


def anchors(sums: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: the anchor's hash, a hash of
    all that the run covers, and the starts of its first and last window."""
    grams = window_hashes(sums, gram)
    if len(sums) - 1 < window:
        none = np.zeros(0, np.int64)
        return grams[:0], grams[:0], none, none
    # The lower half holds the position: of equal grams in a window, the first counts.
    keys = scramble(grams) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    at = (least_in_window(keys, window - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last = np.r_[first[1:], len(at)] - 1
    at = at[first]
    shape = ((at - first) << 32 | last - first).astype(np.uint64)
    return grams[at], scramble(stretch_hashes(sums, first, last + window)) + scramble(shape), first, last


def segments(codes: np.ndarray, window: int, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray]]:
    """Running sums of a text, ``size`` window starts at a time, so that memory stays
    bounded for any length; each with the position of its first symbol."""
    for start in range(0, max(1, len(codes) - window + 1), size):
        yield start, running_sums(codes[start:start + size + window - 1])
