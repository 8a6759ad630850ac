"""Vectorised hashing of words and word n-grams for batches of texts inside a task.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A batch of texts is hashed in a few numpy passes over its bytes: a
running polynomial gives the hash of any stretch as a difference of two
prefixes, so n-grams of every length cost the same.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLAB = 900_000
# Length of the tables of powers; longer texts go through them in steps.
_STEP = 1 << 20


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for every byte value, and the first powers of the base and of its inverse."""
    byte_values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    forward = np.full(_STEP, _BASE)
    backward = np.full(_STEP, np.uint64(_inverse(int(_BASE))))
    forward[0] = backward[0] = 1
    return byte_values, np.cumprod(forward), np.cumprod(backward)


def _steps(base: int, n: int) -> np.ndarray:
    """The powers 0, _STEP, 2 * _STEP, ... of ``base``: with the tables, they give every power."""
    step = pow(base, _STEP, 1 << 64)
    return np.array([pow(step, k, 1 << 64) for k in range(n)], np.uint64)


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """Words of a batch of texts: word i of the batch belongs to text ``doc[i]``."""

    def __init__(self, texts: list[str | None], fold_case: bool = True):
        self._build([t.encode("utf-8", "surrogatepass") if t else b"" for t in texts], fold_case)

    @classmethod
    def of_bytes(cls, texts: list[bytes], fold_case: bool = True) -> Words:
        self = cls.__new__(cls)
        self._build(texts, fold_case)
        return self

    def _build(self, texts: list[bytes], fold_case: bool) -> None:
        rows = [b" ".join((t.lower() if fold_case else t).split()) for t in texts]
        data = np.frombuffer(b" ".join(rows) + b" ", np.uint8)
        byte_values, powers, _ = _tables()
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        forward = _steps(int(_BASE), len(data) // _STEP + 1)
        self._back = _steps(_inverse(int(_BASE)), len(forward))
        for k, step in enumerate(forward):
            part = data[k * _STEP:(k + 1) * _STEP]
            self._prefix[k * _STEP + 1:][:len(part)] = byte_values[part] * powers[:len(part)] * step
        np.cumsum(self._prefix, out=self._prefix)
        ends = np.flatnonzero(data == 32)
        starts = np.r_[0, ends[:-1] + 1]
        full = ends > starts  # an empty text leaves a gap without a word
        self.starts, self.ends = starts[full], ends[full]
        lengths = np.array([len(r) for r in rows], np.int64)
        self.first_byte = np.cumsum(lengths + 1) - lengths - 1
        self.doc = np.searchsorted(self.first_byte, self.starts, "right") - 1
        self.counts = np.bincount(self.doc, minlength=len(rows))
        self.n_texts = len(rows)

    def hashes(self, n: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every run of ``n`` words inside one text."""
        if len(self.starts) < n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        a, b = self.starts[: len(self.starts) - n + 1], self.ends[n - 1:]
        inside = self.doc[: len(a)] == self.doc[n - 1:]
        return self.stretch(a[inside], b[inside]), self.doc[: len(a)][inside]

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes between each start and end."""
        back = _tables()[2][start & (_STEP - 1)] * self._back[start // _STEP]
        return mixed_bits((self._prefix[end] - self._prefix[start]) * back)


def slabs(texts: list[str | None], size: int = _SLAB) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts of about ``size`` characters with the number of the first; a longer text comes alone."""
    first, chars = 0, 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if i > first and chars + n > size:
            yield first, texts[first:i]
            first, chars = i, 0
        chars += n
    if first < len(texts):
        yield first, texts[first:]


def shingle_sets(texts: list[str | None], n: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``n`` words.

    A text with fewer words has one: its whole word sequence.  A text without
    words has none.
    """
    for _, part in slabs(texts):
        words = Words(part)
        hashes, doc = words.hashes(n)
        short = np.flatnonzero((words.counts > 0) & (words.counts < n))
        if len(short):
            first = np.searchsorted(words.doc, short)
            last = first + words.counts[short] - 1
            hashes = np.r_[hashes, words.stretch(words.starts[first], words.ends[last])]
            doc = np.r_[doc, short]
            order = np.argsort(doc, kind="stable")
            hashes, doc = hashes[order], doc[order]
        bounds = np.searchsorted(doc, np.arange(words.n_texts + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[a:b])
