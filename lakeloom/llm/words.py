"""Word splitting and hashing of whole batches of texts with array operations.

A word is a run of characters other than ASCII white space. Word codes are 64-bit
hashes of a word's UTF-8 bytes: equal words have equal codes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def to_bytes(text: str | None) -> bytes:
    """UTF-8 bytes; a missing text counts as empty and lone surrogates become '?'."""
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def slices(texts: Sequence[bytes], limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Index ranges of about ``limit`` bytes each, so working arrays stay small; no text is cut."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield start, i
            start, size = i, 0
        size += len(t) + 1
    if start < len(texts):
        yield start, len(texts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes, so that any part of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_MIX)
    return x ^ (x >> np.uint64(29))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, b in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + n // 4, b, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


class Words:
    """The words of several texts: ``starts``/``ends`` in ``buffer`` and ``bounds``, the first word of each text and the total."""

    def __init__(self, texts: Sequence[bytes]):
        self.buffer = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        inside = np.concatenate([[False], ~_SPACE[self.buffer]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        self.bounds = np.searchsorted(self.starts, offsets)

    def codes(self, prefix: int | None = None) -> np.ndarray:
        """One 64-bit code per word, of its first ``prefix`` bytes if given."""
        up, down = _base_powers(len(self.buffer) + 1)
        sums = np.zeros(len(self.buffer) + 1, np.uint64)
        np.cumsum((self.buffer.astype(np.uint64) + np.uint64(1)) * up[: len(self.buffer)], out=sums[1:])
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        return mix((sums[ends] - sums[self.starts]) * down[self.starts])


def grams(codes: np.ndarray, n: int) -> np.ndarray:
    """A code for every run of ``n`` neighbouring words."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    out = codes[: len(codes) - n + 1].copy()
    for k in range(1, n):
        out = out * np.uint64(_BASE) + codes[k : len(codes) - n + 1 + k]
    return mix(out)
