"""Vectorised hashing of byte strings, shared by the text operators.

`SubstringHashes` answers "what is the hash of data[a:b]" for whole arrays of
substrings at once, from one pass of prefix sums over the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Texts are hashed in blocks of about this many bytes, which bounds the arrays.
BLOCK = 1 << 20


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            size = max(n, 2 * len(cls.up), 1 << 14)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


class SubstringHashes:
    """64-bit hashes of substrings of `data`; equal substrings hash alike wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        _Powers.reach(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        # +1 keeps zero bytes from vanishing in the sum.
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _Powers.up[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _Powers.down[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all substrings of `width` bytes, in order."""
        n = max(len(self.sums) - width, 0)
        return mix((self.sums[width:] - self.sums[:n]) * _Powers.down[:n])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z only, leaving every other byte as it is."""
    return _LOWER[data]


def _word_blocks(data: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about BLOCK bytes that cut no word."""
    start, end = int(places[0]), int(places[-1])
    while start < end:
        stop = min(start + BLOCK, end)
        whole = int(places[np.searchsorted(places, stop, "right") - 1])
        if whole > start:
            stop = whole
        else:
            limit = int(places[np.searchsorted(places, stop, "left")])
            while stop < limit and not _SPACE[data[stop]]:
                stop += 1
        yield start, stop
        start = stop


def word_hashes(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of texts that lie end to end in `data`, text i from places[i] on.

    A word is a run of bytes other than ASCII white space. The second array says
    where each text's words begin among the hashes, with the end as last entry.
    """
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, stop in _word_blocks(data, places):
        inner = places[np.searchsorted(places, start, "right") : np.searchsorted(places, stop, "left")] - start
        word = ~_SPACE[data[start:stop]]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        first[inner] = word[inner]
        last[inner - 1] = word[inner - 1]
        begin = np.flatnonzero(first)
        hashes.append(SubstringHashes(data[start:stop]).of(begin, np.flatnonzero(last) + 1))
        starts.append(begin + start)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), places)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` words, in order; empty when there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, width):
        total = mix(total) + words[k : n + k]
    return mix(total)
