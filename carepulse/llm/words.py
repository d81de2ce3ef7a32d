"""Vectorised splitting of whole texts into hashed words.

A word is a run of bytes other than the ASCII white space characters (space and
``\\t`` to ``\\r``).  A column of texts is one Arrow buffer of UTF-8 bytes, so a batch is
split and hashed with a few NumPy passes and no Python object per word.  Buffers
are worked through in slices of about a megabyte, which bounds the memory
whatever the length of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Words:
    """Words of a batch in text order; word ``i`` spans bytes ``start[i]:end[i]`` of ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each text's first word; one more entry than there are texts
    hash: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, SLICE_BYTES + 4096), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the bounds of each; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):  # more than one chunk remains only for huge columns
            texts = pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks])
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.empty(0, np.uint8)
    return data, bounds - bounds[0]


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Split every text and hash every word; ``lower`` treats A-Z as a-z."""
    data, bounds = text_buffer(texts)
    inside = _IS_WORD[data]
    before = np.empty(len(data) + 1, bool)  # whether the byte before continues the same text's word
    before[0] = before[-1] = False
    before[1:-1] = inside[:-1]
    before[bounds] = False
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[bounds] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    codes = _LOWER_CODES if lower else _CODES
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):  # a slice ends with a word
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + SLICE_BYTES, "right")))
        power, inverse = _powers_to(int(end[to - 1] - low) + 1)
        part = data[low:end[to - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * power[:len(part)], out=sums[1:])
        s, e = start[at:to] - low, end[at:to] - low
        hashes[at:to] = mix((sums[e] - sums[s]) * inverse[s])
        at = to
    return Words(data, start, end, np.searchsorted(start, bounds), hashes)


def sequence_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words that lie in one text, and the index of each one's first word."""
    count = len(words.hash)
    if count < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = np.zeros(count - n + 1, np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += words.hash[k:count - n + 1 + k]
    whole = np.ones(len(out), bool)
    for k in range(1, n):  # runs that start up to n-1 words before a text's first word cross into it
        cut = words.first[1:-1] - k
        whole[cut[(cut >= 0) & (cut < len(out))]] = False
    # texts shorter than n words can hide a later text's boundary behind their own
    at = np.flatnonzero(whole)
    limit = words.first[np.searchsorted(words.first, at, "right")]
    at = at[at + n <= limit]
    return mix(out[at]), at
