"""Vectorised word and shingle hashing over batches of UTF-8 texts.

Words are runs of bytes other than ASCII white space (space, \\t to \\r), which
in UTF-8 equals splitting the text at those characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes hashed at once; longer input is cut at white space.
SLICE = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _hash_slice(data: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    solid = ~SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], solid, [False]))))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    chars = (LOWER[data] if fold_case else data)[solid].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(chars)) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    powers = np.cumprod(powers)
    hashes = np.add.reduceat(chars * powers[place], first)
    return starts, mixed(hashes + lengths.astype(np.uint64))


def word_hashes(data: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and 64-bit hash of every word in a byte buffer."""
    starts, hashes, lo = [], [], 0
    while lo < len(data):
        hi = min(lo + SLICE, len(data))
        if hi < len(data):
            gaps = np.flatnonzero(SPACE[data[lo:hi]])
            while not len(gaps) and hi < len(data):
                gaps = np.flatnonzero(SPACE[data[hi : hi + SLICE]]) + (hi - lo)
                hi = min(hi + SLICE, len(data))
            hi = lo + int(gaps[-1]) + 1 if len(gaps) else len(data)
        s, h = _hash_slice(data[lo:hi], fold_case)
        starts.append(s + lo)
        hashes.append(h)
        lo = hi
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def text_words(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a binary column, and each row's offsets into them.

    Null texts have no words.  Row ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    values = [v or b"" for v in texts.to_pylist()]
    data = np.frombuffer(b" ".join(values) + b" ", dtype=np.uint8)
    ends = np.cumsum([len(v) + 1 for v in values], dtype=np.int64) if values else np.empty(0, np.int64)
    starts, hashes = word_hashes(data, fold_case)
    return hashes, np.concatenate(([0], np.searchsorted(starts, ends))).astype(np.int64)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A shorter text gives its whole word sequence as one shingle; no words, none.
    """
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    total = np.full(len(words) - size + 1, np.uint64(size))
    for k in range(size):
        total = total * _BASE + words[k : len(words) - size + 1 + k]
    return np.unique(mixed(total))


def small_batches(batches, rows: int = 2000, size: int = 16 << 20):
    """Cut record batches so that each holds few rows and, rows allowing, few bytes."""
    for batch in batches:
        lo = 0
        while lo < batch.num_rows:
            step = min(rows, batch.num_rows - lo)
            while step > 1 and batch.slice(lo, step).nbytes > size:
                step = (step + 1) // 2
            yield batch.slice(lo, step)
            lo += step


@contextmanager
def few_rows_a_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand wide rows to Python a few at a time while the block runs its jobs."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
