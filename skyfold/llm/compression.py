"""Quality rules on word and line counts, then on how well a text compresses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.words import small_batches, text_words

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
LEVEL = 3
CHUNK = 4096
#: (bytes from which the band holds, least and most compressed bytes per byte of the whole text).
#: Short texts repeat less by nature, so both limits fall with length.
BANDS = ((0, 0.30, 1.10), (512, 0.28, 0.80), (2048, 0.24, 0.70), (8192, 0.20, 0.65), (65536, 0.15, 0.60))
#: The same limits for single chunks, and the share of chunks that may break them.
CHUNK_BAND, CHUNK_SHARE = (0.15, 0.70), 0.3
SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, bad_chunks double, in_band boolean"
)


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words covered by runs of ``window`` words that occur at least twice.

    Runs are compared exactly, by ranking pairs of ranked halves; ``window`` is a power of two.
    """
    if len(words) <= window:
        return 0
    _, rank = np.unique(words, return_inverse=True)
    size = 1
    while size < window:
        pair = rank[:-size].astype(np.int64) * len(words) + rank[size:]
        _, rank, seen = np.unique(pair, return_inverse=True, return_counts=True)
        size *= 2
    twice = np.flatnonzero(seen[rank] > 1)
    if not len(twice):
        return 0
    return int(np.minimum(np.diff(twice, append=twice[-1] + window), window).sum())


def _compressed_share(pack: zstandard.ZstdCompressor, data: bytes) -> float:
    return len(pack.compress(data)) / len(data)


def _in_band(size: int, ratio: float, bad_chunks: float, bands) -> bool:
    low, high = next((lo, hi) for least, lo, hi in reversed(bands) if size >= least)
    return low <= ratio <= high and bad_chunks <= CHUNK_SHARE


def _measures(bands):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        for batch in small_batches(batches):
            words, bounds = text_words(batch.column(1), fold_case=False)
            rows = []
            for i, value in enumerate(batch.column(1).to_pylist()):
                text = value or b""
                own = words[bounds[i] : bounds[i + 1]]
                lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\r\v\f")]
                spaces = len(text) - len(text.translate(None, b" \t\n\r\v\f"))
                ratio = _compressed_share(pack, text) if text else 1.0
                chunks = [text[k : k + CHUNK] for k in range(0, len(text) - CHUNK + 1, CHUNK)]
                if len(text) > CHUNK and len(text) % CHUNK:
                    chunks.append(text[-CHUNK:])
                bad = [not CHUNK_BAND[0] <= _compressed_share(pack, c) <= CHUNK_BAND[1] for c in chunks]
                share = sum(bad) / len(bad) if bad else 0.0
                rows.append((
                    len(own), len(text.decode("utf-8", "replace")) - spaces, len(text) - len(text.translate(None, SYMBOLS)),
                    len(lines) - len(set(lines)), repeated_words(own), ratio, share, _in_band(len(text), ratio, share, bands),
                ))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names=[c.split()[0] for c in SCHEMA.split(", ")])

    return measure


def quality_rules(docs: DataFrame, bands=BANDS) -> DataFrame:
    """Judge every whole text by simple counts and by compression bands.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (repeats of an
    earlier non-blank line), n_repeat_words (words in 8-word runs found at least
    twice), base_failed (under 20 words, or over 30 % repeated words), ratio
    (zstandard bytes per byte), bad_chunks (share of 4 KB chunks, the
    last 4 KB among them, outside the chunk limits) and kept.

    A text is kept when the counts pass, the whole text's ratio lies in the band
    for its length, and at most 30 % of its chunks are out of bounds: a low
    ratio means repetition, a high one noise or encoded data.  Null and empty
    texts have no words and fail.  Repeated rows each get a row; other columns
    are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    measured = source.mapInArrow(_measures(bands), SCHEMA)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"), "ratio", "bad_chunks",
    )
