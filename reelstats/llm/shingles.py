"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
# Texts hashed at once; the arrays made from them take many times as much memory.
CHUNK_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = 2**64 - 1
# Lower-case ASCII letters, digits, and every byte of a character beyond ASCII belong to words.
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256).astype(np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) ^ values >> np.uint64(32)


def _powers(size: int, base: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, base, dtype=np.uint64))])


class Shingles:
    """Shingles of a list of texts.

    ``hashes`` holds one value per shingle, text after text, and ``counts`` how
    many each text has.  A text of one to four words is one shingle, a text
    without a word has none.  ``keys`` are two hashes of each text's words in order.
    """

    _up = _powers(1, _BASE)
    _down = _powers(1, pow(_BASE, -1, 2**64))

    def __init__(self, texts: list[str]):
        lowered = [t.lower().encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b" ".join([*lowered, b""]), dtype=np.uint8)
        if len(data) >= len(self._up):
            Shingles._up, Shingles._down = _powers(2 * len(data), _BASE), _powers(2 * len(data), pow(_BASE, -1, 2**64))
        inside = _IN_WORD[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * self._up[: len(data)])])
        words = mix((sums[ends] - sums[starts]) * self._down[starts])
        bounds = np.cumsum([0, *[len(t) + 1 for t in lowered]])
        first = np.searchsorted(starts, bounds)
        n_words = np.diff(first)
        place = np.arange(len(words)) - np.repeat(first[:-1], n_words)
        self.keys = [self._sums(mix(words + place.astype(np.uint64) * np.uint64(odd)), n_words) for odd in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]
        padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
        left = np.repeat(n_words, n_words) - place
        rolled = np.zeros(len(words), dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            rolled += np.where(left > k, padded[k : k + len(words)], 0).astype(np.uint64) * np.uint64(2 * k * k + 6 * k + 1)
        self.hashes = mix(rolled[(left >= SHINGLE_WORDS) | (place == 0)])
        self.counts = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)

    @staticmethod
    def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
        end = np.cumsum(counts)
        return (total[end] - total[end - counts]).view(np.int64)

    def minima(self, functions: int) -> np.ndarray:
        """For each text with shingles, its smallest hash under each of several hash functions."""
        some = self.counts > 0
        starts = (np.cumsum(self.counts) - self.counts)[some]
        short = (self.hashes >> np.uint64(32)).astype(np.uint32)
        odd = np.random.default_rng(11).integers(0, 2**31, functions, dtype=np.uint32) * 2 + 1
        out = np.empty((functions, int(some.sum())), dtype=np.uint32)
        if len(starts):
            for number, factor in enumerate(odd):
                turned = short * factor
                turned ^= turned >> np.uint32(15)
                turned *= np.uint32(0x2C1B3C6D)
                out[number] = np.minimum.reduceat(turned, starts)
        return out.T

    def sets(self) -> list[np.ndarray]:
        """Each text's different shingles, shortened to 32 bits, in order."""
        return [np.unique((part >> np.uint64(32)).astype(np.uint32)) for part in np.split(self.hashes, np.cumsum(self.counts)[:-1])]
