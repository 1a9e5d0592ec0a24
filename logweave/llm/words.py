"""Words of whole texts as 64-bit hashes, for many texts at once.

Tasks that need every word of a corpus work on the bytes of a batch of texts
with numpy instead of looping over words. Both word definitions treat every
non-ASCII character as part of a word, so UTF-8 bytes can be classified one by
one. Long texts are hashed piece by piece; only the hashes are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PIECE = 1 << 17  # bytes hashed at a time


def bytes_outside(*ranges: tuple[int, int]) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    for first, last in ranges:
        inside[first:last + 1] = False
    return inside


SPACED = bytes_outside((0x20, 0x20), (0x09, 0x0D))  # anything between white space
ALNUM = bytes_outside((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))  # digits, a-z, non-ASCII

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


class HashedWords(NamedTuple):
    hashes: np.ndarray  # uint64, all words of all texts in order
    first: np.ndarray   # index of each text's first word, and the number of words at the end
    sizes: np.ndarray   # bytes in each word


def mix(x: np.ndarray) -> np.ndarray:
    """A uint64 array with every bit depending on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers.get(name, ())) < n:
        factors = np.full(n, base, dtype=np.uint64)
        factors[0] = 1
        _powers[name] = np.multiply.accumulate(factors)
    return _powers[name][:n]


def edges(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in a byte array."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = is_word[data]
    change = np.flatnonzero(np.diff(inside))
    return change[::2], change[1::2]


def hash_words(texts: Iterable[bytes], is_word: np.ndarray = SPACED) -> HashedWords:
    """The words of each text, in order. Equal words have equal hashes in every task."""
    texts = list(texts)
    data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    starts, ends = edges(data, is_word)
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        lo = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, lo + PIECE, side="right")))
        n = int(ends[upto - 1] - lo)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data[lo:lo + n]] * _power("up", _BASE, max(n, PIECE))[:n], out=total[1:])
        s, e = starts[done:upto] - lo, ends[done:upto] - lo
        down = _power("down", pow(_BASE, -1, 2**64), max(n, PIECE))
        hashes[done:upto] = mix((total[e] - total[s]) * down[s])
        done = upto
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return HashedWords(hashes, np.searchsorted(starts, offsets), ends - starts)


def stretches(words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for the words from each ``first`` up to its ``end``, equal for equal words."""
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _power("up", _BASE, max(len(words), PIECE))[:len(words)], out=total[1:])
    down = _power("down", pow(_BASE, -1, 2**64), max(len(words) + 1, PIECE))
    return mix((total[end] - total[first]) * down[first])


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words (also those that cross texts)."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
    return mix(total)


def encoded(texts: Iterable[str | None], lower: bool = False) -> list[bytes]:
    """UTF-8 of each text; null counts as empty, lone surrogates as question marks."""
    return [(t.lower() if lower else t).encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]


def groups(sizes: Iterable[int], limit: int = 1 << 22) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``; a larger item stands alone."""
    start = end = total = 0
    for size in sizes:
        if end > start and total + size > limit:
            yield slice(start, end)
            start, total = end, 0
        total += size
        end += 1
    if end > start:
        yield slice(start, end)
