"""Words of many texts at once as 64-bit hashes, for operators that run on Arrow batches.

A word is a run of characters other than space and \\x09-\\x0D, with A-Z in lower case.
Different words share a hash with a chance of about one in 2**64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_WINDOW = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit integers over the whole range; one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each pair, in its order."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def _powers(n: int) -> np.ndarray:
    factors = np.full(n + 1, _BASE, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _hash_words(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word in ``data``; ``begins`` marks where texts begin."""
    solid = ~_IS_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1] | begins[1:]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    at = np.arange(len(data)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(data)]))))
    at[~solid] = 0
    values = (_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(int(at.max()))[at]
    values[~solid] = 0
    return mix(np.add.reduceat(values, starts)), starts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the number of words of each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    begins = np.zeros(len(data) + 1, bool)
    begins[bounds] = True
    hashes, firsts, a = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while a < len(data):  # windows of bounded size that cut no word
        b = a + _WINDOW
        while b < len(data) and not (begins[b] or _IS_SPACE[data[b]]):
            b += 1
        found, starts = _hash_words(data[a:b], begins[a : b + 1][: len(data[a:b])])
        hashes.append(found)
        firsts.append(starts + a)
        a = b
    counts = np.diff(np.searchsorted(np.concatenate(firsts), bounds))
    return np.concatenate(hashes), counts


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts hold about ``most_bytes``, and a row at least."""
    sizes = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    a = 0
    while a < batch.num_rows:
        b = max(a + 1, int(np.searchsorted(sizes, (sizes[a - 1] if a else 0) + most_bytes)))
        yield batch.slice(a, b - a)
        a = b
