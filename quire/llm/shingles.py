"""Word shingles of a text as hashes, and min-hash signatures of their sets."""

from __future__ import annotations

import numpy as np

#: Words per shingle, symbols per signature.
WORDS, SYMBOLS = 5, 32
CHUNK = 4  # symbols per chunk

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.default_rng(20_240_501)
FACTORS = _random.integers(0, 1 << 63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, SYMBOLS, dtype=np.uint64)
PLACES = _random.integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the base and of its inverse, grown to the longest text seen."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << int(n - 1).bit_length()
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)], dtype=np.uint64)
                                  for b in (BASE, INVERSE))
        return self.up, self.down


POWERS = Powers()


def word_hashes(text: str) -> np.ndarray:
    """A hash per word of the text with A-Z lower-cased; words end at ASCII white space.

    Running sums of characters times powers of the base give every word's
    polynomial hash at once.
    """
    data = LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    inside = np.r_[False, ~SPACES[data], False]
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    up, down = POWERS.upto(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], dtype=np.uint64)]
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    hashes = word_hashes(text)
    n = len(hashes)
    if not n:
        return hashes
    width = min(n, words)
    total = np.full(n - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total += hashes[i:n - width + 1 + i] * PLACES[i]
    return np.unique(mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Sixteen bits of the smallest value of each hash function over the set."""
    least = np.array([(shingles * a + b).min() for a, b in zip(FACTORS, SHIFTS)], dtype=np.uint64)
    return (mixed(least) >> np.uint64(48)).astype(np.uint16)


def lookup_keys(symbols: np.ndarray) -> np.ndarray:
    """Keys under which signatures with at most one error in a chunk meet.

    Each chunk gives one key per symbol left out: the chunk's number, the place
    left out and the other three symbols, packed without loss.
    """
    chunks = symbols.reshape(-1, CHUNK).astype(np.int64)
    keys = []
    for out in range(CHUNK):
        a, b, c = (chunks[:, i] for i in range(CHUNK) if i != out)
        keys.append(((np.arange(len(chunks)) * CHUNK + out) << 48) | (a << 32) | (b << 16) | c)
    return np.concatenate(keys)
