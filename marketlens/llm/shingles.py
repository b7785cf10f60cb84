"""Hashes of word shingles for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that is hashed at once, in bytes; about sixty times as much memory is needed.
CHUNK_BYTES = 250_000
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spreads 64-bit values evenly over all bits (a multiply and shift finaliser)."""
    x = x + np.uint64(salt)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every white-space separated word, A-Z in lower case if ``lower``, and where each text's words begin and end.

    Prefix sums of the bytes times powers of an odd number give every word's polynomial hash at once.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    if lower:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    word = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = np.concatenate([[False], word[:-1]]), np.concatenate([word[1:], [False]])
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    powers = np.cumprod(np.full(len(data), _BASE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(data * powers)])
    inverse = np.cumprod(np.full(len(data), np.uint64(pow(int(_BASE), -1, 2**64))))
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, np.searchsorted(starts, bounds)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each word on; the last ``n - 1`` stand for shorter runs and mean nothing."""
    runs = words.copy()
    for k in range(1, n):
        whole = max(0, len(words) - k)
        runs[:whole] = runs[:whole] * _STEP + words[k:]
    return mixed(runs)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``n``-word shingles.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    words, bounds = word_hashes(texts)
    runs = run_hashes(words, n)
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= n:
            out.append(np.unique(runs[start:end - n + 1]))
        else:
            few = words[start:start + 1]
            for word in words[start + 1:end]:
                few = few * _STEP + word
            out.append(mixed(few[:end - start], n))
    return out
