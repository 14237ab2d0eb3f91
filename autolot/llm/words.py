"""Vectorised word splitting and hashing of Arrow text columns, for use inside tasks.

Words are maximal runs of bytes other than ASCII white space (space and bytes 9 to
13). Null texts count as empty. All functions work on whole texts and hold a few
dozen bytes of scratch space per byte of at most a few megabytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

WORDS_PER_HASH_PASS = 100_000
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, one text after another, and the n + 1 offsets of the texts."""
    column = texts.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about max_bytes of text, or a single longer text."""
    _, offsets = buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first byte and end byte of every word."""
    solid = ~IS_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = offsets[1:] > offsets[:-1]
    edges = offsets[:-1][filled]
    first[edges] = solid[edges]
    edges = offsets[1:][filled] - 1
    last[edges] = solid[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; the spans are in order and do not overlap.

    Prefix sums of byte codes times powers of an odd base, modulo 2**64, give the
    polynomial hash of any span by one subtraction and one multiplication.
    """
    out = np.empty(len(starts), np.uint64)
    powers = inverses = np.ones(1, np.uint64)
    for at in range(0, len(starts), WORDS_PER_HASH_PASS):
        s, e = starts[at : at + WORDS_PER_HASH_PASS], ends[at : at + WORDS_PER_HASH_PASS]
        part = data[s[0] : e[-1]]
        if len(powers) < len(part):
            powers = np.full(len(part), BASE, np.uint64)
            inverses = np.full(len(part), BASE_INVERSE, np.uint64)
            powers[0] = inverses[0] = 1
            np.cumprod(powers, out=powers)
            np.cumprod(inverses, out=inverses)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_CODE[part] * powers[: len(part)], out=sums[1:])
        s, e = s - s[0], e - s[0]
        out[at : at + len(s)] = (sums[e] - sums[s]) * inverses[s] + (e - s).astype(np.uint64)
    return mix(out)


def runs(text_of: np.ndarray, word_hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first word, and hash, of every run of `length` words inside one text."""
    n = len(word_hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = (total + word_hashes[k : k + n]) * np.uint64(BASE)
    inside = np.flatnonzero(text_of[:n] == text_of[length - 1 :])
    return inside, mix(total[inside])
