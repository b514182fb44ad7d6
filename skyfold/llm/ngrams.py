"""Character n-grams of whole texts as hashed codes, computed on arrays of code points."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_FACTOR = np.uint32(0x9E3779B1)


def code_points(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all lower-cased texts in a row, and where each text begins and ends."""
    folded = [(t or "").lower() for t in texts]
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in folded]))).astype(np.int64)
    joined = "".join(folded).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32), bounds


def gram_codes(points: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A ``bits``-wide hash of the n-gram that starts at each place with room for one."""
    count = max(0, len(points) - size + 1)
    total = np.full(count, np.uint32(size))
    for k in range(size):
        total = (total ^ points[k : k + count]) * _FACTOR
        total ^= total >> np.uint32(15)
    return (total * _FACTOR) >> np.uint32(32 - bits)


def text_chunks(texts: Sequence[str | None], size: int = 1 << 21) -> Iterator[tuple[int, list[str | None]]]:
    """Cut a list of texts into runs of about ``size`` characters; gives each run's first position."""
    lo, held, total = 0, [], 0
    for text in texts:
        held.append(text)
        total += len(text or "")
        if total >= size:
            yield lo, held
            lo, held, total = lo + len(held), [], 0
    if held:
        yield lo, held


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no model learns from: crc32 of the id as text, modulo 4, is 2."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def share_of(key: Column, share: Column | float) -> Column:
    """True for a fixed, evenly spread share of keys."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000
