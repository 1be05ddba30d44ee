"""Word shingles of many texts at once, hashed with numpy.

A word is a run of bytes other than white space (space, tab to carriage
return); A-Z are lower-cased.  A text's set holds the 64-bit hashes of its
distinct runs of ``width`` words.  A text with fewer words has one shingle,
its whole word sequence; one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # texts hashed together; a longer text is hashed alone

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` with about ``most`` bytes of text each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most:
            yield start, i
            start, held = i, 0
        held += size
    if len(sizes) > start:
        yield start, len(sizes)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(lengths)
    data = _LOWER[np.frombuffer(b"".join(texts), dtype=np.uint8)]
    empty = np.empty(0, dtype=np.uint64)
    if not len(data):
        return [empty] * len(texts)

    word = ~_IS_SPACE[data]
    before, after = np.roll(word, 1), np.roll(word, -1)
    filled = lengths > 0
    before[(ends - lengths)[filled]] = False
    after[ends[filled] - 1] = False
    first = np.flatnonzero(word & ~before)
    last = np.flatnonzero(word & ~after)
    if not len(first):
        return [empty] * len(texts)

    # a word's hash is its polynomial, moved to exponent zero
    running = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), dtype=np.uint64)
    running = np.concatenate([np.zeros(1, dtype=np.uint64), running])
    hashes = mix((running[last + 1] - running[first]) * _powers(_BASE_INVERSE, len(data))[first])

    row = np.searchsorted(ends, first, side="right")
    total = np.zeros(len(first), dtype=np.uint64)
    for k, factor in enumerate(_powers(_BASE, width + 1)[1:]):
        same = row[k:] == row[: len(row) - k]
        total[: len(row) - k] += np.where(same, hashes[k:] * factor, np.uint64(0))
    total = mix(total)
    n_words = np.bincount(row, minlength=len(texts))
    stop = np.cumsum(n_words)
    begin = stop - n_words
    return [np.unique(total[a : a + max(1, n - width + 1)]) if n else empty for a, n in zip(begin, n_words, strict=True)]
